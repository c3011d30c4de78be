"""Identify a text's language by compression.

A few kilobytes of text per language serve as a raw-content dictionary for
zstandard. A text is compressed with each dictionary, and the language whose
dictionary leaves the fewest bytes wins. The text is compressed in short
blocks, each on its own: otherwise a long text would soon compress by its own
earlier words and say nothing about the language. Narrow margins are rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
BLOCK_BYTES = 4096
LEVEL = 6

#: Tables for a dictionary and a block, about 100 kB together.
TABLES = {"window_log": 17, "hash_log": 17, "chain_log": 17}

GUESS = T.StructType([
    T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType()),
])


def fit_dictionaries(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    dictionary_chars: int = 100_000, excerpt_chars: int = 300,
) -> dict[str, bytes]:
    """One dictionary per language from at most ``dictionary_chars`` characters of labelled texts.

    Each sampled document gives one excerpt from its middle, so no single text
    fills a dictionary. Which documents are sampled follows from a hash of the
    key. Languages are taken to be few (their names come from the labels);
    rows with a NULL text or language play no part.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.xxhash64(F.col(key)).alias("draw"), F.col(text).alias("text")
    )
    needed = -(-dictionary_chars // excerpt_chars)
    share = {r["lang"]: min(1.0, 3.0 * needed / r["n"]) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return {}
    shares = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
    middle = F.greatest((F.length("text") - excerpt_chars) / 2, F.lit(0)).cast("int")
    sample = (
        rows.where(F.pmod("draw", F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
        .select("lang", "draw", F.substring("text", middle + 1, F.lit(excerpt_chars)).alias("text"))
        .distinct()
        .collect()
    )
    out = {}
    for name in sorted(share):
        excerpts = [r["text"] for r in sorted(sample, key=lambda r: (r["draw"], r["text"])) if r["lang"] == name]
        out[name] = "\n".join(excerpts)[:dictionary_chars].lower().encode()
    return out


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=False, write_dict_id=False, **TABLES)
    out = []
    for content in dictionaries:
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(compression_params=settings)
        out.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=settings))
    return out


def compressed_sizes(text: str, dictionaries: tuple[bytes, ...]) -> list[int]:
    """Bytes that the whole text, in lower case, takes with each dictionary."""
    data = text.lower().encode()
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    return [sum(len(c.compress(b)) for b in blocks) for c in _compressors(dictionaries)]


def guessed(text: Column, dictionaries: dict[str, bytes], least_margin: float = 0.002) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each text.

    ``lang`` is the language with the smallest size; ties go to the first name
    in order. A NULL text or one without a letter is ``und``, scored 0 and
    rejected. ``score`` runs from 0 to 1: it is 1 / (1 + the sum over the other
    languages of 2 to the power of minus the bytes they need more). ``rejected``
    is true where the runner-up needs less than ``least_margin`` (a share of the
    smallest size) more. Without dictionaries every text is ``und``.
    """
    names, contents = tuple(dictionaries), tuple(dictionaries.values())

    @F.arrow_udf(GUESS)
    def guess(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
        found = []
        for text, has_letter in zip(texts.to_pylist(), lettered):
            if not has_letter or not names:
                found.append((UNDETERMINED, 0.0, True))
                continue
            sizes = np.array(compressed_sizes(text, contents))
            best = int(sizes.argmin())
            more = np.delete(sizes - sizes[best], best)
            narrow = bool(len(more)) and float(more.min()) < least_margin * float(sizes[best])
            found.append((names[best], float(1 / (1 + np.exp2(-more.astype(float)).sum())), narrow))
        lang, score, rejected = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())], names=GUESS.names
        )

    return guess(text)
