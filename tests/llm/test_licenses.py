"""Test the license scanner against a brute-force search and on deliberately edited notices."""

import random
import re
from collections import Counter

import pytest

from paysift.llm import licenses
from paysift.llm.license_templates import COMMON_NAMES, NOTICES, Template
from paysift.llm.licenses import WORD_PATTERN, scan_licenses
from paysift.runtime import materialize
from tests.compare import get_physical_plan
from tests.llm import corpus


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def test_finds_all_exact_matches_without_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    rng = random.Random(0)
    fragments = (
        "MIT|mit|License|license|licenses|Apache|General Public|public|é|K|k|2".split(
            "|"
        )
    )
    separators = [" ", " ", "\n", "-", ", ", "_", "", "\u00a0"]
    rows = [
        (
            i,
            "".join(
                rng.choice(fragments) + rng.choice(separators) for _ in range(i % 40)
            ),
        )
        for i in range(400)
    ]
    rows += [(400, "mit license " * 3_000), *corpus.ODD_DOCUMENTS]
    templates = [*COMMON_NAMES, Template("one", "k"), Template("echo", "mit mit")]

    scanned = scan_licenses(corpus.documents(spark, rows), templates)

    expected = Counter()
    for doc_id, text in rows:
        words = reference_tokenize(text)
        spans = [
            (i, i + len(phrase) - 1, template_idx, templates[template_idx].label, 1.0)
            for template_idx, phrase in enumerate(
                reference_tokenize(template.text) for template in templates
            )
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
        expected[doc_id, len(words), tuple(sorted(spans))] += 1
    assert (
        Counter((*row[:2], tuple(row.spans)) for row in scanned.collect()) == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop", get_physical_plan(scanned) + plans[0]
    )
    assert "Exchange hashpartitioning" not in plans[0]


def test_matches_edited_notices_but_not_fragments(spark):
    notice = next(
        reference_tokenize(template.text)
        for template in NOTICES
        if template.label == "mit"
    )
    filler = corpus.prose(1, 50).split()
    edited = [
        *notice[:12],
        "our",
        "dear",
        *notice[12:28],
        *notice[30:40],
        "oops",
        *notice[41:],
    ]
    reordered = [
        word for i in range(len(notice) - 3, -1, -3) for word in notice[i : i + 3]
    ]
    texts = [
        filler + notice,
        filler + edited + filler,
        notice + notice,
        notice[:20],
        notice[:24] + filler + notice[24:],
        reordered,
    ]

    docs = corpus.documents(spark, enumerate(map(" ".join, texts)))
    doc_spans = [
        row.spans for row in scan_licenses(docs, NOTICES).orderBy("doc_id").collect()
    ]

    n_words = len(notice)
    positions = [
        [(span.label, span.first_word, span.last_word) for span in spans]
        for spans in doc_spans
    ]
    repeated_spans = [("mit", 0, n_words - 1), ("mit", n_words, 2 * n_words - 1)]
    assert positions == [
        [("mit", 50, 49 + n_words)],
        [("mit", 50, 49 + n_words)],
        repeated_spans,
        [],
        [],
        [],
    ]
    assert [doc_spans[0][0].similarity, doc_spans[1][0].similarity] == [
        1,
        (n_words - 3) / n_words,
    ]


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert scan_licenses(corpus.documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="must have words"):
        scan_licenses(corpus.documents(spark, []), [Template("none", "--")])
