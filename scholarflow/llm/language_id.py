"""Language identification by compression.

Each language is a Zstandard dictionary of raw text. A text's distinct words are cut into blocks,
every block is compressed with each dictionary, and the language whose dictionary gives the
smallest total wins: shared words and spellings are cheap to encode. Case, digits, symbols and
repetition carry no language and are left out; the whole text is read. A narrow margin over the
second-best language marks the answer as unreliable.
"""

from __future__ import annotations


import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from scholarflow.sources.tables import load_table

UNKNOWN = "und"
# A language's dictionary: random slices of this many characters from up to this many texts.
SLICE_CHARS, SLICES = 800, 192
BLOCK_BYTES = 512
LEVEL = 3
MIN_MARGIN = 0.01

LETTERS = regex.compile(r"\p{L}+")


def plain(words: list[str]) -> bytes:
    return " ".join(words).encode()


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (text, lang): a bounded random choice of slices.

    Texts are dealt to ``SLICES`` groups by their hash; each group gives a slice from the text
    with the smallest hash. Rows without text or language are ignored.
    """
    rank = F.xxhash64("text")
    start = F.pmod(F.shiftright(rank, 8), F.greatest(F.lit(1), F.length("text") - SLICE_CHARS)).cast("int")
    chosen = (
        labelled.where("text != '' and lang is not null")
        .select("lang", rank.alias("rank"), F.substr("text", start + 1, F.lit(SLICE_CHARS)).alias("piece"))
        .groupBy("lang", F.pmod("rank", F.lit(SLICES)).alias("group"))
        .agg(F.min(F.struct(F.shiftright("rank", 8).alias("rank"), "piece"))["piece"].alias("piece"))
        .groupBy("lang").agg(F.array_join(F.sort_array(F.collect_list("piece")), "\n").alias("sample"))
    )
    return {r["lang"]: plain(LETTERS.findall(r["sample"].lower())) for r in chosen.collect()}


def predicted_language(text: Column, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """(lang, score, reliable) of ``text``.

    ``score`` is the share of bytes saved against the second-best language, 0 to 1, and
    ``reliable`` is false if it is under ``min_margin``. Texts that are null or without a letter,
    and all texts if there are no samples, are ``und`` with score 0. Equal sizes go to the first
    language by name.
    """
    names = sorted(samples)

    @arrow_udf("struct<lang:string,score:double,reliable:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        coders = []
        for name in names:
            known = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False).compress)
        found = []
        for text in texts.to_pylist():
            words = LETTERS.findall(text.lower()) if text else []
            if not names or not words:
                found.append((UNKNOWN, 0.0, False))
                continue
            data = plain(list(dict.fromkeys(words)))
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(code(b)) for b in blocks) for code in coders]
            best = min(range(len(names)), key=sizes.__getitem__)
            second = min((s for k, s in enumerate(sizes) if k != best), default=sizes[best])
            margin = 1 - sizes[best] / second
            found.append((names[best], margin, margin >= min_margin))
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)], ["lang", "score", "reliable"]
        )

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them by id."""
    docs = load_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    samples = language_samples(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), samples).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.reliable")
