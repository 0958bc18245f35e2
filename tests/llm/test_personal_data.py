import re
from hashlib import sha256
from random import Random

from tenderlens.llm import personal_data, queries
from tests.comparing import assert_rows
from tests.llm.corpora import (
    edge_case_rows,
    generate_text,
    uses_python_udf,
    read_table_rows,
    table,
)

# All names, addresses and numbers in this file are synthetic.


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_entities(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_entities_match_reference_patterns(spark):
    rng = Random(0)
    fragments = [
        *"@@....-- +_(é\U0001f600\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
        "+49 30",
    ]
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=60))) for i in range(600)
    ]
    rows += [
        (700, "a@b.c_d@e.f"),
        (701, "1.2.3.4.5.6.7.8 999.1.1.1.1 " + "0" * 30 + "1.2.3.4"),
    ]
    result_df = personal_data.sanitise(table(spark, rows))
    actual = [
        (i, [tuple(span) for span in spans if span.kind in REFERENCE_PATTERNS])
        for i, _, spans in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((row[0], expected_entities(row[1])) for row in rows), key=repr
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_PATTERNS)
    assert not uses_python_udf(result_df)


def test_identifying_terms_are_removed_or_generalised(spark):
    rows = [(i, f"the common {generate_text(i, 5)}") for i in range(100, 400)]
    suffix = "of Tarnwick: vexley@mail.example \ufeffcommon"
    rows += [(i, "\U0001f600 Vexley, the Oboist" + " " * i + suffix) for i in (1, 2, 3)]
    rows += [
        (4, "an oboist of Tarnwick"),
        *((i, f"of {generate_text(i, 3)}") for i in range(5, 40)),
    ]
    rows += [(i, "Copied thrice 10.0.0.1") for i in (50, 51, 52)] + [
        (60, "+1 192.168.100.200 4111111111111111@a.b")
    ]
    policy = personal_data.RedactionPolicy(broader_terms={"oboist": "musician"})
    actual = {
        row.doc_id: row
        for row in personal_data.sanitise(table(spark, rows), policy).collect()
    }
    assert actual[1].text == "\U0001f600 , the musician of [NAME]: [EMAIL] \ufeffcommon"
    assert list(map(tuple, actual[1].spans)) == [
        ("email", 34, 53),
        ("generalised", 14, 20),
        ("generalised", 24, 32),
        ("removed", 2, 8),
    ]
    assert actual[50].text == "  [IP]"
    assert actual[60].text == "+1 [IP] [EMAIL]"
    assert all(
        (actual[i].text, actual[i].spans) == (text, [])
        for i, text in rows
        if not expected_entities(text)
    )


def test_redacts_names_near_rare_entities_but_keeps_distant_rare_words(spark):
    filler = " the common" * 30
    expected = {
        "Quillon the q1@mail.example": (1, " the [EMAIL]"),
        "the Marwick +49 30 5550100": (1, "the  [PHONE]"),
        "+49 (30) 5550100 the Marwick": (1, "[PHONE] the "),
        f"Ondrel 10.0.0.2{filler} gazebo": (1000, f" [IP]{filler} gazebo"),
        f"zither{filler} Brannock the common the common 10.0.0.3": (
            1,
            f"zither{filler} [NAME]{filler[:22]} [IP]",
        ),
        f"Yarrow{filler} yarrow@post.example": (1, f"{filler} [EMAIL]"),
        f"10.0.1.1{filler} 10.0.1.2 Sedley{filler} 10.0.1.3": (
            1,
            f"[IP]{filler} [IP] {filler} [IP]",
        ),
        **{
            f"Tolvane{filler * repeats} 10.0.0.4": (1, f"{filler * repeats} [IP]")
            for repeats in (1, 2, 3)
        },
        "the common": (3000, "the common"),
    }
    texts = [text for text, (copies, _) in expected.items() for _ in range(copies)]
    result_df = personal_data.sanitise(table(spark, list(enumerate(texts)))).select(
        "doc_id", "text"
    )
    assert_rows(result_df, [(i, expected[text][1]) for i, text in enumerate(texts)])


def test_long_texts_avoid_stack_overflow_and_quadratic_time(spark):
    email_list = " ".join(f"user{i}@mail.example" for i in range(20_000))
    rows = [
        (1, "a" * 500_000 + " @ " + "1" * 500_000 + " 1.1"),
        (2, "x@" + "a." * 100_000 + "a"),
    ]
    rows += [(3, "+1" + " 2" * 100_000)]
    rows += [(10 + i, email_list + " " * i) for i in range(3)]
    result_df = personal_data.sanitise(table(spark, rows)).selectExpr(
        "doc_id", "size(spans)", "length(rtrim(text))"
    )
    expected_email_rows = [(10 + i, 20_000, 159_999) for i in range(3)]
    assert_rows(
        result_df, [(1, 0, 1_000_007), (2, 1, 7), (3, 0, 200_002), *expected_email_rows]
    )


def test_query_lists_all_entities_and_preserves_documents_without_pii(spark, tables):
    actual = {
        row.doc_id: row for row in queries.sanitised_documents(spark, tables).collect()
    }
    for doc_id, text, _ in read_table_rows(tables):
        row, spans = actual.pop(doc_id), expected_entities(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)
        assert (row.sanitised_text == text) == (not spans)
    assert not actual


def test_empty_input_returns_no_rows(spark):
    assert personal_data.sanitise(table(spark, [])).isEmpty()
