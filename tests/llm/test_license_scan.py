import re
import time

from menucast.llm.license_scan import BASE_PHRASES, NoticeScanner, scan_licenses
from rows import ODD_TEXTS, by_id, documents, words


def test_base_places_match_a_search_word_by_word(spark):
    texts = ["MIT License, mit-license. MIT licensed", "x Apache\nLicense y General  Public LICENSE", "submit license", "é mit license"]
    found = by_id(scan_licenses(documents(spark, list(enumerate(texts)))))
    for i, text in enumerate(texts):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(tokens))
                  if tokens[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(tokens), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_notices_with_errors_are_found_and_placed(spark):
    filler = " ".join(words(50, 1))
    found = by_id(scan_licenses(documents(spark, [
        (1, f"{filler} Licensd under the Apache Licence, 2.0 {filler}"),
        (2, f"{filler} redistribution and use in sorce and binary form {filler}"),
        (3, f"{filler} the general idea of a public office {filler}")])))
    assert found[1].labels == "apache" and found[1].base_labels == "" and 0.8 < found[1].score < 1
    assert (found[1].spans[0].first_word, found[1].spans[0].end_word, found[1].spans[0].errors) == (50, 55, 2)
    assert found[2].labels == "bsd"
    assert found[3].labels == "" and found[3].score == 0


def test_odd_and_no_rows(spark):
    assert {r.labels for r in scan_licenses(documents(spark, ODD_TEXTS)).collect()} == {""}
    assert scan_licenses(documents(spark, [])).count() == 0


def test_very_many_notices_in_one_text():
    began = time.monotonic()
    found = NoticeScanner().scan("mit license x " * 700_000)
    assert (found["n_base"], found["last_word"]) == (700_000, 2_099_997)
    assert time.monotonic() - began < 60
