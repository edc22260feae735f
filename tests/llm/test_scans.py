"""The scans for personal data and secrets. All names, numbers and credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from clickframe.llm import queries
from clickframe.llm.credentials import find_secrets
from clickframe.llm.pii import find_candidate_spans, find_personal_data
from clickframe.llm.weak_labels import estimate_reliabilities
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows


def extract_digits(match: re.Match) -> list[int]:
    return [int(c) for c in match[0] if c.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits)))
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}
PII_FRAGMENTS = "a|b.c|@|x.org|.|-| | |+|+1 (555) |4111 1111 1111 1111|10.0.|255|256|007|0|é|🙂|\n|_%"

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
SECRET_FRAGMENTS = (
    "token|Secret|API_KEY|passwd|=|:| |\"|'|AKIA|QZ7Q8Z9X|0123456789ab|f|x-|🙂|\n"
)


@pytest.mark.parametrize(
    ("query", "rules", "pieces"),
    [
        (queries.personal_data, PII_RULES, PII_FRAGMENTS),
        (queries.leaked_secrets, SECRET_RULES, SECRET_FRAGMENTS),
    ],
    ids=["personal data", "secrets"],
)
def test_base_spans_match_reference_regexes(spark, tmp_path, query, rules, pieces):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(pieces.split("|"), k=rng.randint(1, 60)))
        for _ in range(500)
    ]
    repetitive_texts = [
        "1 " * 9000,
        "a@b" + ".c" * 9000,
        "a@b.c+d@e.f",
        "1.2.3.4 token=abcdef " * 3000,
        "0" * 30 + ".1.1.1",
    ]
    rows = [*enumerate(texts + repetitive_texts), *make_edge_case_rows()]
    create_documents_df(spark, rows).selectExpr("*", "'web' AS source").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = []
    for doc_id, text in rows:
        rule_matches = [
            [m for m in re.finditer(pattern, text or "") if is_valid(m)]
            for pattern, is_valid in rules.values()
        ]
        spans = sorted(
            (m.start(), rule_idx, m.end())
            for rule_idx, matches in enumerate(rule_matches)
            for m in matches
        )
        serialized = ",".join(
            f"{list(rules)[rule_idx]}:{start}:{end}" for start, rule_idx, end in spans
        )
        expected.append(
            (
                doc_id,
                *map(len, rule_matches),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result = [
        (
            *row[: len(rules) + 2],
            ",".join(
                span for span in row.spans.split(",") if span.split(":")[0] in rules
            ),
        )
        for row in query(spark, tmp_path).collect()
    ]
    assert all(
        sum(row[1 + rule_idx] for row in expected) > 0 for rule_idx in range(len(rules))
    )
    assert sort_rows(result) == sort_rows(expected)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.8, 0.65, 0.9])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        labels
        * np.where(rng.random((40_000, 4)) < expected, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(expected, abs=0.02)


def test_classifier_detects_pii_spans_without_false_positives(spark):
    cases = {
        "Contact Maria Schmidt today.": [("name", "Maria Schmidt")],
        "Please call (415) 555-0134 now.": [("local_phone", "(415) 555-0134")],
        "my ssn is 536-22-1984": [("national_id", "536-22-1984")],
        "pay to DE89 3704 0044 0532 0130 00 soon": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "she was born on 1984-03-12": [("birth_date", "1984-03-12")],
        "write jo [at] example [dot] org. Bye": [
            ("masked_email", "jo [at] example [dot] org")
        ],
        "version 1.2.3.4": [("ip", "1.2.3.4")],
        "it appeared on 1984-03-12": [],
        "see order 415-555-0134-77": [],
        "pay to DE00 3704 0044 0532 0130 00 soon": [],
        "at Brown University and Green Valley": [],
    }
    texts = list(cases)
    for row in find_personal_data(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect():
        text = texts[row.doc_id]
        assert [(f.kind, text[f.start : f.end]) for f in row.findings] == cases[text]


def test_classifier_generalizes_beyond_labelling_functions(spark):
    known_name_texts = [
        f"said witness {given} {family}"
        for given in ("Anna", "Paul", "Wei")
        for family in ("Kim", "Lopez")
    ] * 8
    rows = [
        (0, "said witness Zorblax Quuxen"),
        (1, "we like Zorblax Quuxen"),
        *((2, text) for text in known_name_texts),
    ]
    finding_counts = {
        row.doc_id: len(row.findings)
        for row in find_personal_data(create_documents_df(spark, rows)).collect()
    }
    assert finding_counts == {0: 1, 1: 0, 2: 1}


def test_pii_candidate_plan_has_no_python_udfs(spark):
    plan = (
        find_candidate_spans(create_documents_df(spark, [(1, "text")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("large", [False, True])
def test_secrets_are_classified_by_owner_count(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    common_token = "ghp_" + "Zq81LmVx0TbN4cRy7KdW2s"
    private_token = "ghp_" + "Hu5Jp9AeG3fYo6XiB1nMw8"
    rows = [
        *(
            (1, f"token = k3Jx9QpL2m {common_token}", "main", owner)
            for owner in ("ann", "bob", None)
        ),
        *(
            (2, f"password: r8Tz4WqN7v {private_token}", f"fork {n % 12}", "ann")
            for n in range(30)
        ),
        *(
            (3, "postgres://app:Vb7nK2xQ9z@db/app", "main", owner)
            for owner in ("ann", "bob")
        ),
        (4, "api_key=your_key_here", None, "ann"),
        (5, "nothing", "main", "ann"),
    ]
    docs_df = create_documents_df(
        spark, rows, "doc_id long, text string, repo string, account string"
    )
    actual = find_secrets(docs_df, repository="repo", owner="account").collect()
    assert len(actual) == len(rows)
    assert {
        row.doc_id: [
            (f.kind, f.owners, f.repositories, f.verdict) for f in row.findings
        ]
        for row in actual
    } == {
        1: [("assign", 3, 3, "example")],
        2: [("assign", 1, 12, "live"), ("vendor_token", 1, 12, "live")],
        3: [("url_password", 2, 2, "shared")],
        4: [("assign", 1, 1, "placeholder")],
        5: [],
    }


def test_empty_tables_have_no_findings(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
    assert (
        find_secrets(
            create_documents_df(spark, []), repository="doc_id", owner="origin"
        ).collect()
        == []
    )
