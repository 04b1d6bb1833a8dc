import re

import pytest

from txnwatch.llm import quality_rules

TEXTS = [None, "", "one", "a b c d e f g h " * 2 + "z " * 5, "x x x x x x x x x", "a\n\na\n a\n\t\nb b\nb b", "#*$%&|<> é",
         "long " * 30_000, " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(8)), "\x0b\x1c  "]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows, covered = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            covered |= {i + k for i in places for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = quality_rules.judge(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        expected = measured(texts[r["doc_id"]])
        assert tuple(r)[1:6] == expected, r["doc_id"]
        assert r["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r["base_failed"] and r["kept"])
    return {r["doc_id"]: r for r in rows}


def test_measures_match_a_plain_count(documents, odd_documents):
    check(odd_documents)
    assert check(documents(TEXTS))[8]["kept"]


def test_thresholds_follow_the_source(documents):
    prose = lambda i, word: " ".join(f"{word}{i * 1000 + k}" for k in range(60))
    # One source writes symbols in every text, the other never does.
    plain = [(prose(i, "w"), "en", "plain") for i in range(150)] + [(prose(1, "w#$"), "en", "plain")]
    coded = [(prose(i, "#w"), "en", "code") for i in range(10, 160)]
    rows = check(documents(plain + coded))
    assert [i for i, r in rows.items() if not r["kept"]] == [150]


def test_keeping_agrees_with_the_verdicts(documents, odd_documents):
    kept = quality_rules.keep_usual(odd_documents)
    assert kept.columns == odd_documents.columns
    expected = [r["doc_id"] for r in quality_rules.judge(odd_documents).where("kept").collect()]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(expected)
    # Columns that share a measure's name stay as they are.
    extra = odd_documents.selectExpr("*", "'mine' as n_words", "1 as usual")
    assert set(r["n_words"] for r in quality_rules.keep_usual(extra).collect()) == {"mine"}
    assert quality_rules.keep_usual(documents(["x"]).limit(0)).count() == 0


def test_good_documents_stay(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    verdicts = quality_rules.judge(docs).where("not base_failed").join(labels, "doc_id")

    assert verdicts.where("quality = 1 and not kept").count() == 0
    assert verdicts.where("quality = 0 and not kept").count() > 0.8 * verdicts.where("quality = 0").count()
