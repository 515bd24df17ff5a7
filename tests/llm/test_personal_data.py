"""Tests for PII masking, using reference regexes for identifiers and a corpus seeded with quasi-identifiers.

All names, addresses and numbers are synthetic.
"""

import random
import re

from riskflow.llm.personal_data import sanitize
from tests.llm.corpora import (
    documents,
    generate_edge_case_documents,
    generate_prose,
    verify_and_collect_results,
)

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_valid_card_number(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def test_detects_and_masks_identifiers(spark):
    rng = random.Random(12)
    fragments = [
        "a@b.c",
        "@",
        "x_",
        ".",
        ".",
        "-",
        " ",
        "+1",
        "(55)",
        "1.2",
        "255",
        "256.",
        "0" * 12,
        "9" * 11,
        CARD_NUMBER,
        "é𝒳",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    overlapping_pii = f"𝒳 +1 10.20.30.40 or {CARD_NUMBER}@example.org, a@example.org_b@example.org; 1.2.3.256"
    rows = [
        (-1, overlapping_pii),
        *enumerate(texts),
        *generate_edge_case_documents(rng),
    ]
    results = verify_and_collect_results(
        sanitize(documents(spark, rows, ["spans"]), min_texts=1000), rows
    )
    for row in results:
        expected_spans = [
            (pii_type, *match.span())
            for pii_type, (pattern, is_valid) in PII_RULES.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match.group())
        ]
        assert [span[:3] for span in row.spans] == expected_spans
        assert (row.sanitized_text == row.text) == (not expected_spans)
    masked_text = {row.doc_id: row.sanitized_text for row in results}[-1]
    assert masked_text == "𝒳 [PHONE] or [CARD], [EMAIL][EMAIL]; 1.2.3.256"


def test_generalizes_or_redacts_quasi_identifiers_and_handles_long_inputs(spark):
    rng = random.Random(13)
    signature = "the Kalomiville Zyxwell office: jo@example.org"
    texts = [f"Zyxwell {generate_prose(rng, 50)} {signature}" for _ in range(3)]
    texts += ["Quorbit wrote from 10.0.0.1 once"] * 5
    texts += [f"the office {generate_prose(rng, 100)}" for _ in range(150)]
    texts += [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".1",
        "x@" + "y." * 100_000,
        "10.0.0.2; " * 5000,
    ]
    rows = list(enumerate(texts))
    results = verify_and_collect_results(
        sanitize(documents(spark, rows), min_texts=3), rows
    )
    for row in results[:3]:
        assert row.sanitized_text.startswith("[REDACTED] ")
        assert row.sanitized_text.endswith("the Ka* [REDACTED] office: [EMAIL]")
        assert [span.kind for span in row.spans] == ["email", "term", "term", "term"]
    assert {row.sanitized_text for row in results[3:8]} == {
        "Quorbit wrote from [IP] once"
    }
    assert all(row.sanitized_text == row.text for row in results[8:-2])
    assert [row.sanitized_text for row in results[-2:]] == ["[EMAIL].", "[IP]; " * 5000]


def test_redacts_single_occurrence_name_near_email(spark):
    rows = [
        (0, "Please write to Vantrop at jv@example.org"),
        *((n, "Please write to us") for n in range(1, 30)),
    ]
    pii_row, *clean_rows = verify_and_collect_results(
        sanitize(documents(spark, rows)), rows
    )
    assert pii_row.sanitized_text == "Please write to [REDACTED] at [EMAIL]"
    assert all(row.spans == [] for row in clean_rows)


def test_context_window_is_ten_terms_per_side_excluding_numbers(spark):
    # The names and the card number are synthetic.
    filler = "exp 09/27 " * 9
    rows = [
        (0, f"Quorbit Vantrop {filler}: {CARD_NUMBER} {filler}Zyxwell Wexlund"),
        *((n, filler) for n in range(1, 30)),
    ]
    pii_row, *_ = verify_and_collect_results(sanitize(documents(spark, rows)), rows)
    assert (
        pii_row.sanitized_text
        == f"Quorbit [REDACTED] {filler}: [CARD] {filler}[REDACTED] Wexlund"
    )


def test_redacts_distant_name_cooccurring_with_identifier_in_distinct_texts(spark):
    # The names and addresses are synthetic.
    body = "please write soon " * 5
    texts = [f"Vantrop {body * n}jv@example.org" for n in (1, 2)]
    texts += [f"{body}Zyxwell 10.0.0.1", f"Zyxwell {body}10.0.0.1"]
    texts += [f"Quorbit {body}10.0.0.2"] * 2
    rows = list(enumerate([*texts, *[body] * 30]))
    results = verify_and_collect_results(sanitize(documents(spark, rows)), rows)
    expected_texts = [f"[REDACTED] {body * n}[EMAIL]" for n in (1, 2)]
    expected_texts += [f"{body}[REDACTED] [IP]", f"[REDACTED] {body}[IP]"]
    assert [row.sanitized_text for row in results] == [
        *expected_texts,
        *[f"Quorbit {body}[IP]"] * 2,
        *[body] * 30,
    ]


def test_handles_empty_input(spark):
    assert sanitize(documents(spark, [])).collect() == []


def test_sanitizes_large_contact_list(spark):
    # The names and addresses are synthetic. Entry lengths vary so that entries end at every offset within a page.
    names = [
        f"{i:05d}".translate(str.maketrans("0123456789", "abcdéfghij"))
        for i in range(5000)
    ]
    separators = [
        " \N{GRINNING FACE}" + "\r\n" * (i % 7) + " " for i in range(len(names))
    ]
    contact_list = "".join(
        f"{sep}{name} u{i}@example.org"
        for i, (name, sep) in enumerate(zip(names, separators))
    )
    rows = [(1, contact_list), (2, "-" * 504 + " 1.2.3.4"), (3, "nothing to hide")]
    results = verify_and_collect_results(sanitize(documents(spark, rows)), rows)
    expected_texts = [
        "".join(f"{sep}[REDACTED] [EMAIL]" for sep in separators),
        "-" * 504 + " [IP]",
        "nothing to hide",
    ]
    assert [row.sanitized_text for row in results] == expected_texts
