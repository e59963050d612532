"""Compression-based language identification: predict the language whose dictionary compresses the text best."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    desc,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substr,
    xxhash64,
)

from cabstand.operators.dedupe import top_per_key

UNDETERMINED = "und"
MIN_MARGIN = 0.01
SAMPLE_PASSAGES = 256
PASSAGE_CHARS = 256
MAX_LANGUAGES = 500

# Beyond a few kilobytes a text serves as its own dictionary, so it is compressed in segments.
_SEGMENT_BYTES = 2048
# Very short segments would be stored uncompressed regardless of the dictionary. Padding makes them compressible.
_PADDING = bytes(32)
_LETTER = regex.compile(r"\p{L}")
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """One zstandard raw-content dictionary per language, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]

    def classifier(self) -> Callable[[str | None], tuple[str, float]]:
        """Return a function mapping text to its language and margin (relative size reduction over the runner-up).

        A no-dictionary baseline can also be the runner-up, so the margin is zero when no dictionary improves
        compression. Ties go to the more frequent language.
        """
        languages = list(self.dictionaries)
        compressors = [
            _build_compressor(content) for content in (*self.dictionaries.values(), b"")
        ]

        def classify(text: str | None) -> tuple[str, float]:
            if not languages or not text or not _LETTER.search(text):
                return UNDETERMINED, 0.0
            normalized = _normalize_text(text)
            starts = range(0, len(normalized), _SEGMENT_BYTES)
            segments = [
                normalized[start : start + _SEGMENT_BYTES] + _PADDING
                for start in starts
            ]
            sizes = [
                sum(len(compressor.compress(segment)) for segment in segments)
                for compressor in compressors
            ]
            best_idx = sizes.index(min(sizes[:-1]))
            best_size = sizes.pop(best_idx)
            return languages[best_idx], max(1 - best_size / min(sizes), 0.0)

        return classify


def fit_languages(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_passages: int = SAMPLE_PASSAGES,
    passage_chars: int = PASSAGE_CHARS,
) -> LanguageModel:
    """Build each language's dictionary from at most ``sample_passages`` passages of ``passage_chars`` characters.

    One passage is extracted per text at a hash-derived offset, and passages are deduplicated. Rows with no label or
    no letters are ignored. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels, to bound the model size.
    """
    texts = labelled_df.select(
        labelled_df[label_column].cast("string").alias("lang"),
        labelled_df[text_column].alias("text"),
    )
    start = (
        pmod(
            xxhash64("text"), greatest(length("text") - passage_chars + 1, lit(1))
        ).cast("int")
        + 1
    )
    passages = texts.dropna().select(
        "lang", substr("text", start, lit(passage_chars)).alias("passage")
    )
    hashed_passages = passages.filter(col("passage").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("passage")
    )
    passage_counts = hashed_passages.groupBy("lang").agg(
        approx_count_distinct("draw").alias("passages")
    )
    languages = passage_counts.orderBy(desc("passages"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModel({})

    # Downsample map-side, so even the most frequent language shuffles only a small multiple of the sample size.
    strides = {
        lang: max(count // (2 * sample_passages), 1) for lang, count in languages
    }
    stride = map_from_arrays(lit(list(strides)), lit(list(strides.values())))[
        col("lang")
    ]
    downsampled = hashed_passages.filter(pmod("draw", stride) == 0).distinct()
    samples = {lang: [] for lang in strides}
    for row in top_per_key(
        downsampled, ["lang"], [col("draw"), col("passage")], sample_passages
    ).collect():
        samples[row.lang].append(row.passage)
    return LanguageModel(
        {
            lang: _normalize_text(" ".join(sorted(sample)))
            for lang, sample in samples.items()
        }
    )


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the margin) and ``rejected``, overwriting existing columns with those names.

    Prediction uses only the full text and needs no shuffle. It is rejected if its margin is below ``min_margin``,
    as with mixed or unknown languages. Text that is null, empty or has no letters is rejected as ``und`` with
    score 0, as is all text if the model is empty. Duplicate rows are preserved, and empty input gives empty output.
    """
    prediction = _predict_language(df, model, text_column, min_margin)
    return df.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def drop_unidentified(
    df: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return df.filter(~_predict_language(df, model, text_column, min_margin)["rejected"])


def _predict_language(
    df: DataFrame, model: LanguageModel, text_column: str, min_margin: float
) -> Column:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = broadcast_model.value.classifier()
        for texts in batches:
            predictions = (classify(text.as_py()) for text in texts)
            rows = [
                (lang, margin, lang == UNDETERMINED or margin < min_margin)
                for lang, margin in predictions
            ]
            yield pa.array(rows, _PREDICTION_TYPE)

    return predict(df[text_column].cast("string"))


def _normalize_text(text: str) -> bytes:
    """Normalize to lowercase words delimited by single spaces, so digits and formatting do not affect predictions."""
    return (
        b" "
        + b" ".join(
            text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split()
        )
        + b" "
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)
