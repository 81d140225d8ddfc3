"""Explicit schemas for all inputs and tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()
TEXT_ARRAY = ArrayType(TEXT)


def build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def records(**fields: DataType) -> ArrayType:
    return ArrayType(build_struct(**fields))


# Batch input schemas.
MANIFEST = build_struct(
    entry_no=LONG,
    call_id=TEXT,
    url=TEXT,
    title=TEXT,
    date_text=TEXT,
    date_formatted=TEXT,
    duration=TEXT,
)
PROGRESS_LOG = build_struct(
    call_id=TEXT, outcome=TEXT, title=TEXT, error=TEXT, attempted_at=TIMESTAMP
)
FILE_LISTING = build_struct(file_path=TEXT, size_bytes=LONG, modified_at=TIMESTAMP)
PAGES = build_struct(
    page_id=LONG, call_id=TEXT, saved_at=TIMESTAMP, html=TEXT, request_urls=TEXT_ARRAY
)
TRANSCRIPTIONS = build_struct(
    transcription_id=LONG,
    call_id=TEXT,
    received_at=TIMESTAMP,
    audio_channels=INT,
    utterances=records(
        speaker=TEXT,
        channel=TEXT,
        start_ms=LONG,
        end_ms=LONG,
        text=TEXT,
        confidence=DOUBLE,
    ),
)
RAW_DOCUMENTS = build_struct(
    load_seq=LONG, file_name=TEXT, body=TEXT, modified_at=TIMESTAMP
)

# JSON payload embedded in a saved page's data-page attribute.
PAGE_PAYLOAD = build_struct(
    props=build_struct(
        currentUser=build_struct(
            id=TEXT, first_name=TEXT, last_name=TEXT, email=TEXT, avatar_url=TEXT
        ),
        call=build_struct(
            id=TEXT,
            live_stream_id=TEXT,
            title=TEXT,
            topic=TEXT,
            started_at=TEXT,
            state=TEXT,
            permalink=TEXT,
            video_url=TEXT,
            thumbnail_url=TEXT,
            duration_minutes=DOUBLE,
            duration=DOUBLE,
            recording_duration=DOUBLE,
            highlight_count=INT,
            action_item_count=INT,
            internal=BOOLEAN,
            test_call=BOOLEAN,
            sharedRecordingWithAttendees=BOOLEAN,
            speakers=records(id=TEXT, name=TEXT, is_host=BOOLEAN),
            bookmarks=ArrayType(VARIANT),
            recording=VARIANT,
            universalShareable=VARIANT,
        ),
    )
)

# Call document schema (the complete record of one call) and its nested types.
PARTICIPANTS = records(speaker_id=TEXT, name=TEXT, is_host=BOOLEAN)
QUESTIONS = records(speaker_id=TEXT, question=TEXT)
SUMMARY = build_struct(
    purpose=TEXT,
    key_takeaways=TEXT_ARRAY,
    topics=records(title=TEXT, points=TEXT_ARRAY),
    next_steps=TEXT_ARRAY,
)
CALL_DOCUMENT = build_struct(
    id=TEXT,
    url=TEXT,
    share_url=TEXT,
    title=TEXT,
    date=TEXT,
    date_formatted=TEXT,
    duration=TEXT,
    host_name=TEXT,
    company_domain=TEXT,
    participants=PARTICIPANTS,
    summary=SUMMARY,
    transcript_text=TEXT,
    questions=QUESTIONS,
    extracted_at=TEXT,
    status=TEXT,
)

# Intermediate data extracted while building a call document.
CUES = records(cue_id=TEXT, speaker_name=TEXT, text=TEXT)
SPEAKERS = records(
    speaker=TEXT,
    channel=TEXT,
    utterances_count=LONG,
    total_time=LONG,
    segments=records(start=LONG, end=LONG, text=TEXT, confidence=DOUBLE),
)
PAGE_METADATA = build_struct(
    call=build_struct(
        id=TEXT,
        title=TEXT,
        started_at=TEXT,
        permalink=TEXT,
        duration_minutes=DOUBLE,
        duration_seconds=DOUBLE,
        live_stream_id=TEXT,
        topic=TEXT,
        state=TEXT,
        internal=BOOLEAN,
        test_call=BOOLEAN,
        recording_duration=DOUBLE,
    ),
    host=build_struct(id=TEXT, name=TEXT, email=TEXT, avatar_url=TEXT),
    participants=PARTICIPANTS,
    recording=build_struct(
        seconds=DOUBLE,
        highlight_count=INT,
        action_item_count=INT,
        video_url=TEXT,
        thumbnail_url=TEXT,
        details=VARIANT,
    ),
    bookmarks=ArrayType(VARIANT),
    sharing=build_struct(
        share_url=TEXT, shared_with_attendees=BOOLEAN, details=VARIANT
    ),
    preview=records(cue_id=TEXT, text=TEXT),
    extracted_at=TIMESTAMP,
)

# The six target tables that documents are loaded into.
CALLS = build_struct(
    id=LONG,
    uuid=TEXT,
    url=TEXT,
    share_url=TEXT,
    title=TEXT,
    call_date=DATE,
    date_formatted=TEXT,
    duration_raw=TEXT,
    duration_minutes=INT,
    host_name=TEXT,
    company_domain=TEXT,
    participant_count=INT,
    topics_count=INT,
    questions_count=INT,
    key_takeaways_count=INT,
    next_steps_count=INT,
    raw_data=TEXT,
    summary_data=SUMMARY,
    participants_data=PARTICIPANTS,
    transcript_data=build_struct(transcript_text=TEXT),
    extracted_at=TIMESTAMP,
    status=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
CALL_TABLES = {
    "stored_calls": CALLS,
    "call_participants": build_struct(
        call_id=LONG, speaker_id=TEXT, name=TEXT, is_host=BOOLEAN, created_at=TIMESTAMP
    ),
    "call_topics": build_struct(
        call_id=LONG,
        title=TEXT,
        points=TEXT_ARRAY,
        topic_order=INT,
        created_at=TIMESTAMP,
    ),
    "call_takeaways": build_struct(
        call_id=LONG, takeaway=TEXT, takeaway_order=INT, created_at=TIMESTAMP
    ),
    "call_next_steps": build_struct(
        call_id=LONG, step=TEXT, step_order=INT, created_at=TIMESTAMP
    ),
    "call_questions": build_struct(
        call_id=LONG,
        speaker_id=TEXT,
        question=TEXT,
        question_order=INT,
        created_at=TIMESTAMP,
    ),
}

# Derived columns added by the call store: call_date truncated to the month, and raw_data parsed as a variant.
CALL_MONTH, RAW_JSON = "call_month", "raw_json"

POSTINGS = build_struct(
    call_id=LONG, lexeme=TEXT, positions=ArrayType(INT), weights=TEXT
)
INDEX_ROWS = StructType(
    [*POSTINGS, *build_struct(call_date=DATE, frequency=DOUBLE, reach=DOUBLE)]
)

# Calls with manually written summaries.
REVIEWS = build_struct(
    review_id=LONG,
    title=TEXT,
    call_date=DATE,
    host_name=TEXT,
    transcript_text=TEXT,
    summary_data=SUMMARY,
)

TABLES = {
    "call_manifest": MANIFEST,
    "progress_log": PROGRESS_LOG,
    "artifact_files": FILE_LISTING,
    "call_pages": PAGES,
    "transcriptions": TRANSCRIPTIONS,
    "call_documents": RAW_DOCUMENTS,
    **CALL_TABLES,
    "reviewed_calls": REVIEWS,
}
