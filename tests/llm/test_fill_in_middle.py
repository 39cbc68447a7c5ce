"""The fill-in-middle transformation against plain Python on small rows."""

import hashlib
import re

from tally.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n long, form string"  # names that the operator uses itself


def expected(doc_id, text):
    """(n, form, prefix, middle, suffix, output), with regular expressions over the whole text."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = h4 % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_output_and_restored_text(spark):
    texts = [None, "", " ", "one", " \n two\t ", "größe 日本 🎉 naïve  x", "a <P> b", "tail <S", "P> <M", "x" * 9000,
             "no-break space and\x0bvertical tab ", "word é\n" * 20_000]
    rows = [(100 * k + i, t) for k in range(8) for i, t in enumerate(texts)]
    rows += [(None, "no id here"), (7, "same text"), (7, "same text"), (7, "other text"), (-5, "minus five words")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    pieces = fim.fill_in_middle(docs)
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    want = [(i, *expected(i, t)[:4], digest(expected(i, t)[4]), digest(t)) for i, t in rows]
    got = [tuple(r) for r in fim.digests(fim.restored_pieces(pieces)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    whole = [tuple(r) for r in fim.whole_texts(pieces).collect()]
    assert sorted(whole, key=repr) == sorted(((i, expected(i, t)[1], expected(i, t)[4]) for i, t in rows), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert fim.digests(fim.restored_pieces(fim.fill_in_middle(docs))).count() == 0
