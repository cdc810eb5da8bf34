"""Language identification by compression.

For each language, text known to be in it serves as a zstandard dictionary. A
document compresses best with the dictionary that shares the most with it, so
the smallest result names its language. Where no dictionary is clearly better
than the others, the prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_TEXTS = 64
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 100_000
CHUNK_BYTES = 4096
MIN_MARGIN = 0.001
CLOSE_MARGIN = 0.02
FAST, THOROUGH = zstandard.STRATEGY_GREEDY, zstandard.STRATEGY_BTLAZY2
UNKNOWN = "und"
PREDICTION = "struct<lang_pred: string, score: double, accepted: boolean>"


def fit(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary of up to ``DICTIONARY_BYTES`` per language from columns ``text`` and ``lang``.

    Looks at ``texts`` texts of each language at most, those of up to ``chars``
    characters first, in an order that depends on the texts alone. Rows without
    a text or language are left out.
    """
    usable = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    order = Window.partitionBy("lang").orderBy(F.length("text") > chars, F.xxhash64("text"))
    chosen = usable.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
    parts: dict[str, list[bytes]] = {}
    for row in chosen.select("lang", F.substring("text", 1, DICTIONARY_BYTES).alias("text"), "n").orderBy("lang", "n").collect():
        parts.setdefault(row["lang"], []).append(row["text"].encode().lower())
    return {lang: b"\n".join(p)[:DICTIONARY_BYTES] for lang, p in parts.items()}


class _Sizes:
    """Compressed sizes of texts under every language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], strategy: int):
        settings = zstandard.ZstdCompressionParameters(
            strategy=strategy, window_log=17, chain_log=16, hash_log=15, search_log=4, min_match=3, target_length=32,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        self.coders = []
        for lang in sorted(dictionaries):
            raw = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=settings)
            self.coders.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=settings))

    def of(self, text: bytes) -> tuple[np.ndarray, float]:
        """Each dictionary's total over all chunks, and by what share the second smallest exceeds the smallest.

        Chunks let every part of a long text meet the dictionary.
        """
        chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
        sizes = np.array([sum(len(coder.compress(c)) for c in chunks) for coder in self.coders], float)
        best = np.sort(sizes)[:2]
        return sizes, best[1] / best[0] - 1 if len(best) > 1 else 1.0


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """Predict the language of whole texts.

    Returns a struct of ``lang_pred``, ``score`` (0 to 1, from how many bytes
    the best dictionary saves over the others) and ``accepted`` (whether the
    next best result is larger by ``min_margin`` of its size or more). Close
    calls are compressed again with more effort. Null texts and texts without a
    letter are ``und`` with score 0 and not accepted.
    """
    languages = sorted(dictionaries)
    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fast, thorough = _Sizes(dictionaries, FAST), _Sizes(dictionaries, THOROUGH)
        for texts in batches:
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
            found = []
            for value, has_letters in zip(texts, letters):
                if not has_letters or not languages:
                    found.append({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False})
                    continue
                data = value.as_py().encode().lower()
                sizes, margin = fast.of(data)
                if margin < CLOSE_MARGIN:
                    sizes, margin = thorough.of(data)
                odds = np.exp(-np.minimum((sizes - sizes.min()) / 2, 50))
                found.append({"lang_pred": languages[int(sizes.argmin())], "score": float(1 / odds.sum()),
                              "accepted": bool(margin >= min_margin)})
            yield pa.array(found, result)

    return predict(text)
