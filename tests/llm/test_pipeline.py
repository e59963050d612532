import corpus_pipeline
from cabstand.scratch import materialize
from tests.llm.support import frame, with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the ferry leaves the harbour every morning at six and comes back with the evening tide unless it storms"
GERMAN = "die Fähre verlässt jeden Morgen den Hafen und kommt mit der Abendflut zurück"
# Dummy password for testing only.
TEXT_WITH_SECRET = "the morning ferry has the password: not.a.real.one"
ROWS = [
    (1, ENGLISH, "en", None, None),
    (1, ENGLISH, "en", None, None),
    (2, f"{ENGLISH} badly", None, "a", 1),
    (3, f"{GERMAN} " * 3000, "de", "a", 1),
    (4, TEXT_WITH_SECRET, "en", "a", len(TEXT_WITH_SECRET)),
    (None, GERMAN, "de", "a", 1),
    (5, None, "en", "a", None),
    (6, "", "en", "a", 0),
    (7, "паром уходит утром", None, "a", 18),
]


def test_each_stage_processes_previous_stage_output(spark):
    conflicting_columns = ("row", "before", "score", "rejected")
    redacted = TEXT_WITH_SECRET.replace("not.a.real.one", "[REDACTED]")
    expected_by_stage = [
        ROWS[:6],
        [ROWS[0], *ROWS[3:6]],
        [ROWS[0], ROWS[3], (4, redacted, "en", "a", len(redacted)), ROWS[5]],
    ]
    docs = with_conflicting_columns(frame(spark, SCHEMA, ROWS), *conflicting_columns)
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, ""))
        assert_rows(
            docs, [(*row, *["clash"] * len(conflicting_columns)) for row in expected]
        )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert_rows(
        chunks_df.filter("piece = 0").select("doc_id"), [(1,), (3,), (4,), (None,)]
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    frame(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
