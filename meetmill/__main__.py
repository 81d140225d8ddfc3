from meetmill.cli import main

main()
