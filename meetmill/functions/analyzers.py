"""JSON serialization for analyzers, so a persisted index can record which analyzer built it."""

import json
from dataclasses import asdict

from meetmill.functions.lexemes import Analyzer, PluralFolding
from meetmill.functions.stemming import Stemming

_ANALYZER_TYPES = {"plural_folding": PluralFolding, "stemming": Stemming}


def serialize_analyzer(analyzer: Analyzer) -> str | None:
    """Serialize a built-in analyzer to JSON. Return None for custom analyzers, which cannot be deserialized."""
    for kind, analyzer_type in _ANALYZER_TYPES.items():
        if type(analyzer) is analyzer_type:
            return json.dumps({"kind": kind, **asdict(analyzer)}, ensure_ascii=False)
    return None


def deserialize_analyzer(analyzer_json: str) -> Analyzer:
    settings = json.loads(analyzer_json)
    return _ANALYZER_TYPES[settings.pop("kind")](**settings)
