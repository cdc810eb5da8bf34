"""Fill-in-the-middle texts against a plain version that matches units with a regular expression."""

import hashlib
import random
import re

import pytest

from noiselab.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if four % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), output


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of words and white space, with shared passages, long words and odd rows."""
    rnd = random.Random(8)
    parts = ["a", "bé", "日本", "word", "x" * 700, " ", "  ", "\n", "\t\r\n", " ", "\x0b", "<", "<P", "😀"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 300))) for _ in range(150)]
    passage = "".join(rnd.choices(parts, k=900))
    texts += [texts[i] + passage + texts[i + 1] for i in range(20)]
    texts += [" ".join(["many words"] * 300_000), "y" * 100_000, " " * 50_000, "ab" * 30_000 + " "]
    return texts + [None, "", " ", "a", " a", "a ", " a ", "<P> x y z", "x <M>", "a b c d", "a b c d"] * 4


def test_texts_are_cut_as_drawn_and_restored(spark, texts):
    rows = [(i, t, 1, "spm") for i, t in enumerate(texts)] + [(None, "no id at all", 1, "x"), (0, texts[0], 1, "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, form string").repartition(3)
    cut = infilling.fill_in_middle(docs)
    found = cut.withColumn("restored", infilling.restored(cut.output, cut.form)).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    expected = [(i, *_plain_version(i, t), t or "") for i, t, *_ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_chunks_of_a_shared_passage_are_summarised_once(texts):
    import pyarrow as pa

    rnd = random.Random(1)
    passage = " ".join("".join(rnd.choices("abcdef", k=5)) for _ in range(5000))
    summaries = infilling.ChunkSummaries()
    infilling.Cutter(pa.array(["one " + passage]), summaries)
    before = len(summaries.known)
    infilling.Cutter(pa.array(["quite another beginning " + passage]), summaries)
    assert before > 50 and len(summaries.known) <= before + 2
