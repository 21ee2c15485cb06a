"""PII parsers match the reference regexes; extra spans need a context keyword or enclosing match.

All addresses, numbers and credentials in this module are synthetic.
"""

import random
import re
from hashlib import sha256

from tests.llm.corpus import (
    documents,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_tuples
from tillhouse.llm.pii import find_personal_data, redact_personal_data
from tillhouse.llm.queries import personal_data


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    checksum = sum(
        sum(extract_digits(str(d * (1 + i % 2)))) for i, d in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def assert_span_is_justified(text, pii_type, start, end):
    """Assert that an extra span follows its keyword, or is a valid value inside a longer match."""
    if pii_type == "secret":
        assert text[:start].lower().rstrip("\"'").endswith("token = "), text
        return
    pattern, is_valid = PATTERNS[pii_type.removeprefix("embedded_")]
    assert re.fullmatch(pattern, text[start:end]) and is_valid(text[start:end]), text
    enclosing = [
        m.span()
        for m in re.finditer(pattern, text)
        if m.start() <= start < end <= m.end()
    ]
    assert enclosing and enclosing != [(start, end)], text


def assert_matches_regex_reference(spark, data_dir):
    actual_by_id = {row.doc_id: row for row in personal_data(spark, data_dir).collect()}
    docs = read_rows(data_dir)
    assert len(actual_by_id) == len(docs)
    for doc in docs:
        spans = [
            f"{pii_type}:{match.start()}:{match.end()}"
            for pii_type, (pattern, is_valid) in PATTERNS.items()
            for match in re.finditer(pattern, doc["text"] or "")
            if is_valid(match[0])
        ]
        row, expected_spans = actual_by_id[doc["doc_id"]], ",".join(spans)
        assert row.spans.startswith(expected_spans), doc
        assert row.base_sha256 == sha256(expected_spans.encode()).hexdigest(), doc
        assert all(
            row[f"n_{pii_type}"] == expected_spans.count(pii_type)
            for pii_type in PATTERNS
        )
        for extra_span in filter(
            None, row.spans.removeprefix(expected_spans).split(",")
        ):
            pii_type, start, end = extra_span.split(":")
            assert_span_is_justified(doc["text"], pii_type, int(start), int(end))


def test_base_pii_types_match_regex_reference(spark, corpus_dir, no_corpus_dir):
    assert_matches_regex_reference(spark, corpus_dir)
    assert_matches_regex_reference(spark, no_corpus_dir)


def test_parsers_match_regex_reference_on_fuzzed_text(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        *"@@...+-- ()aZ_%é😀٣",
        "0",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "+49",
        "x.y",
        "555 01",
    ]
    fragments += ["4111111111111111", "5500-0000-0000-0004"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(20_000)
    ]
    assert_matches_regex_reference(spark, write_corpus(tmp_path, enumerate(texts)))


def test_redacts_contextual_pii_and_preserves_other_text(spark):
    cases = {
        "😀 ann@example.com, 10.0.0.1": "😀 [EMAIL], [IP]",
        "IBAN: GB82 WEST 1234 5698 7654 32 NOW": "IBAN: [IBAN] NOW",
        "Account no. 12345678, SSN 000-12-3456.": "Account no. [ACCOUNT], SSN [SSN].",
        "tel:555-0100 or Phone: (020) 555 0101": "tel:[LOCAL_PHONE] or Phone: [LOCAL_PHONE]",
        "from 2001:db8::8a2e:1 at 12:30:45": "from [IPV6] at 12:30:45",
        "at 12 Made Up Street, first floor": "at [STREET], first floor",
        "ftp://ann:pw@example.com/x": "ftp://[LOGIN]/x",
        'API_KEY = "abc123def456".': 'API_KEY = "[SECRET]".',
        None: None,
    }
    non_pii = [
        "IBAN GB00 WEST 1234 5698 7654 32",
        "a token of thanks: 2 roads",
        "std::vector",
        "",
    ]
    non_pii += [
        "the secret: patience",
        "down Made Up Street",
        "1." * 2 + "9" * 100_000,
        "@" * 50_000,
    ]
    cases.update(zip(non_pii, non_pii))
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in cases] * 2)
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [text for (text,) in collect_tuples(redacted_df, "text")] == [
        *cases.values()
    ] * 2
    rescanned_df = find_personal_data(find_personal_data(docs_df))
    assert rescanned_df.columns == [*docs_df.columns, "spans"]
    assert rescanned_df.first().spans == [("email", 2, 17), ("ip", 19, 27)]


def test_redacts_pii_with_adjacent_numbers_or_no_context_keyword(spark):
    key_lines = "MadeUp+/" * 8 + "\n" + "MadeUp=="
    cases = {
        "4111 1111 1111 1111 12/29": "[EMBEDDED_CARD] 12/29",
        "7 3782-822463-10005, thanks": "7 [EMBEDDED_CARD], thanks",
        "10.0.0.1 4111111111111111 5500000000000004": "[IP] [EMBEDDED_CARD] [EMBEDDED_CARD]",
        "+1 (202) 555-0100 192.168.10.1": "[EMBEDDED_PHONE] [IP]",
        "use ghp_" + "madeUp0" * 5 + " here": "use [ACCESS_KEY] here",
        f"EC PRIVATE KEY-----\n{key_lines}\n-----": "EC PRIVATE KEY-----\n[PRIVATE_KEY]\n-----",
    }
    years = " ".join(map(str, range(1900, 2100)))
    non_pii = [
        years,
        "4111 1111 1111 1112 13/29",
        "SLOVAKIA" + "A" * 20,
        "+1 2",
        "1 " * 50_000,
    ]
    cases.update(zip(non_pii, non_pii))
    redacted_df = redact_personal_data(documents(spark, enumerate(cases)))
    assert [text for (text,) in collect_tuples(redacted_df, "text")] == [
        *cases.values()
    ]
