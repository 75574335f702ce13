"""Tests PII detection against reference regexes and checksums. All PII here is synthetic."""

import random
import re
from hashlib import sha256

from gridsheaf.llm import find_personal_data, queries, redact_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_sample_texts,
)
from tests.support.plans import get_physical_plan
from tests.support.session import get_data_folder


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_spans(spark, texts):
    spans = collect_by_doc_id(
        find_personal_data(documents(spark, enumerate(texts))), "spans"
    )
    return [spans[doc_id] for doc_id in range(len(texts))]


def test_base_pii_types_match_reference_rules_on_random_texts(spark):
    fragments = [
        *"0123456789....  --+@@()_aZ%é😀٣\n",
        "4111111111111111",
        "+1 555 010",
        "a@b.c",
    ]
    fragments += ["255.", "256.", "1.2.3.", "007.", "0000", "x.y"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(1500)]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    actual = [
        [s[:3] for s in spans if s.kind in REFERENCE_RULES]
        for spans in detect_pii_spans(spark, texts)
    ]
    assert actual == expected


def test_sample_corpus_scan_matches_reference_without_python_udfs(spark):
    result_df = queries.personal_data_spans(spark, get_data_folder("sf0.01"))
    expected = {}
    for doc_id, text in load_sample_texts("sf0.01").items():
        spans = plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected[doc_id] = (*counts, sha256(serialized.encode()).hexdigest())
    assert (
        collect_by_doc_id(
            result_df, *(f"n_{kind}" for kind in REFERENCE_RULES), "base_sha256"
        )
        == expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.9)],
        "pay GB83 WEST 1234 5698 7654 32 NOW": [],
        "IBAN: NL91ABNA0417164300": [("iban", 1.0)],
        "at 10.0.0.1": [("ip", 0.7)],
        "Server 10.0.0.1": [("ip", 1.0)],
        "10.0.0.1 is the release": [("ip", 0.5)],
        "SSN 123-45-6789": [("ssn", 0.7)],
        "SSN 666-45-6789": [],
        "see 123-45-6789": [],
        "routing 123456780": [("routing", 0.6)],
        "routing 123456781": [],
        "(202) 555-0142": [("local_phone", 0.5)],
        "invoice 202-555-0142": [],
        "+1 (202) 555-0142": [("phone", 0.7)],
        "4111111111111111 5500000000000004": [("listed_card", 0.6)] * 2,
    }
    actual = [
        [(s.kind, s.score) for s in spans]
        for spans in detect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, actual)) == cases


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 20_000,
    ]
    actual = detect_pii_spans(spark, texts)
    assert list(map(len, actual)) == [0, 0, 1, 20_000]
    assert actual[3][-1][:3] == ("email", 159_994, 159_999)


def test_redaction_replaces_entire_spans_and_preserves_other_text(spark):
    cases = {
        "😀 a@b.c\ufeff and 10.0.0.1.": "😀 <EMAIL>\ufeff and <IP>.",
        "x 1.2.3.4@b.c y": "x <EMAIL> y",
        "1.2.3.4 4111111111111111": "<IP> <LISTED_CARD>",
        "+1 202 555 0142@b.c": "<PHONE><EMAIL>",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = documents(
        spark, [*enumerate(cases), (0, next(iter(cases))), (None, "a@b.c")]
    )
    redacted_df = redact_personal_data(docs_df)
    assert (
        redacted_df.columns == docs_df.columns and redacted_df.count() == len(cases) + 2
    )
    assert collect_by_doc_id(redacted_df, "text") == {
        **dict(enumerate(cases.values())),
        None: "<EMAIL>",
    }


def test_edge_case_texts_and_empty_input_return_no_spans(spark):
    assert detect_pii_spans(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert find_personal_data(documents(spark, [])).collect() == []
    assert redact_personal_data(documents(spark, [])).collect() == []
