"""Which numbers are replaced, and in what form. All values are made up or published test numbers."""

from __future__ import annotations

import re

from barvault.llm import pseudonyms

REPLACED = ["4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "+1 (555) 010-4477", "+1 555 010 4477", "+15550104477", "(555) 010-4477",
            "555-010-4477", "+44 20 7946 0958", "+33 1 99 00 12 34", "01 99 00 12 34", "0151 23456789", "DE89 3704 0044 0532 0130 00",
            "GB82WEST12345698765432", "12345678Z", "someone@example.org", "10.0.0.7"]
KEPT = ["4111111111111112", "4111 1111 1111 1112", "DE88 3704 0044 0532 0130 00", "12345678A"]


def shape(text):
    return re.sub("[0-9]", "0", text)


def test_valid_numbers_change_digits_only_and_others_stay(spark):
    rows = [(i, f"x: {v}, end") for i, v in enumerate(REPLACED + KEPT)]
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    again = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame([(i, r.text) for i, r in out.items()], "doc_id long, text string"), "k").collect()}
    for i, text in rows:
        changed = i < len(REPLACED)
        assert (out[i].text != text, out[i].n_replaced) == (changed, int(changed)), text
        assert again[i].n_replaced == int(changed), f"the pseudonym of {text} is not valid: {out[i].text}"
        if "@" not in text and "Z" not in text and "10.0" not in text:
            assert shape(out[i].text) == shape(text)
    assert re.sub("[^0-9]", "", out[0].text) == re.sub("[^0-9]", "", out[1].text)
    assert re.sub("[^0-9]", "", out[3].text) == re.sub("[^0-9]", "", out[5].text)
