import re
import textwrap
from collections import Counter
from itertools import pairwise

from churnsift.llm import jobs
from churnsift.llm.license_templates import TEMPLATES
from churnsift.llm.licenses import license_matches, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    replace_random_words,
    generate_text,
    table,
)
from tests.plans import get_executed_plan


def dice(left, right):
    a, b = (set(pairwise(re.findall(r"\w+", text.lower()))) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def test_size_and_keyword_pruning_preserves_all_matches(spark):
    templates = {
        f"T{size}": [generate_text(size, size)] for size in (3, 6, 9, 17, 33, 70)
    }
    texts = [
        " ".join(
            (
                replace_random_words(text, n_words, n_edits).split()
                + generate_text(n_words, 40).split()
            )[:n_words]
        )
        for [text] in templates.values()
        for n_edits in range(3)
        for n_words in range(1, 110)
    ]
    expected = Counter(
        (n, name, dice(text, template))
        for n, text in enumerate(texts)
        for name, [template] in templates.items()
        if dice(text, template) >= 0.8
    )
    matches_df = license_matches(table(spark, list(enumerate(texts))), templates)
    assert len(expected) > 100
    assert collect_multiset(matches_df.select("doc_id", "license", "dice")) == expected


def test_detects_licenses_regardless_of_formatting(spark):
    commented = textwrap.indent(
        textwrap.fill(TEMPLATES["Apache-2.0"][1].upper(), 50), " * "
    )
    dual_license = "Licensed under the ISC License\nLicensed under CC BY-NC 4.0"
    cases = [
        (f"Copyright (c) 2020 A. N. Other\n\n{TEMPLATES['MIT'][1]}", "MIT", "MIT"),
        (
            f"/*\n{commented}\n */\n\n{generate_text(0, 500)}",
            "Apache-2.0",
            "Apache-2.0",
        ),
        (TEMPLATES["BSD-2-Clause"][0], "BSD-2-Clause", "BSD-2-Clause"),
        (TEMPLATES["BSD-3-Clause"][0], "BSD-3-Clause", "BSD-3-Clause"),
        (
            f"{generate_text(1, 50_000)}. Released under the MIT licence! Then more.",
            "MIT",
            "MIT",
        ),
        (dual_license, "CC-BY-NC-4.0", "CC-BY-NC-4.0,ISC"),
        (
            "© 2021 Some Firm. All rights reserved.",
            *["LicenseRef-All-Rights-Reserved"] * 2,
        ),
        ("My driving license was released under protest.", None, ""),
    ]
    rows = [*((n, text) for n, (text, _, _) in enumerate(cases)), *EDGE_CASE_DOCUMENTS]
    expected = Counter(
        (n, best_match, licenses) for n, (_, best_match, licenses) in enumerate(cases)
    )
    expected.update((doc_id, None, "") for doc_id, _ in EDGE_CASE_DOCUMENTS)
    assert collect_multiset(scan_licenses(table(spark, rows)).drop("dice")) == expected


def test_detects_license_notices_across_paragraphs_and_within_sentences(spark):
    def make_header(name):
        clauses = re.sub(r"\s(?=\d\. |THIS SOFTWARE IS)", "\n\n", TEMPLATES[name][0])
        return textwrap.indent(clauses, "# ")

    # The copyright holders and projects are fictional.
    bsd2 = make_header("BSD-2-Clause")
    bsd3 = make_header("BSD-3-Clause")
    body = generate_text(0, 500)
    copyright_notice = "(c) 2020 Some Firm. All rights reserved."
    reserved_id = "LicenseRef-All-Rights-Reserved"
    bulleted_bsd3 = re.sub(r"\d\. ", "* ", bsd3)
    gpl_notice = "licensed under the GNU General Public License, version 3"
    cases = [
        (f"{bsd2}\n\n{body}", "BSD-2-Clause"),
        (f"{bsd3}\n\n{body}", "BSD-3-Clause"),
        (f"{copyright_notice}\n\n{bsd3}\n\n{body}", f"BSD-3-Clause,{reserved_id}"),
        (
            f"{body}\n\n{copyright_notice}\n\n{bulleted_bsd3}",
            f"BSD-3-Clause,{reserved_id}",
        ),
        (f"{body}\n\n{bsd3}\n\n{bsd2}\n\n{body}", "BSD-2-Clause,BSD-3-Clause"),
        ("This project is licensed under the MIT License.", "MIT"),
        ("Copyright 2020 Some Firm, released under the MIT License.", "MIT"),
        (f"{body} this work is {gpl_notice} {body}", "GPL-3.0"),
        (
            f"The tool is {gpl_notice} and its manual is released under CC BY 4.0 too.",
            "CC-BY-4.0,GPL-3.0",
        ),
    ]
    scan_df = scan_licenses(
        table(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert collect_multiset(scan_df.drop("license")) == Counter(
        (n, 1, licenses) for n, (_, licenses) in enumerate(cases)
    )


def test_window_pruning_preserves_all_matches(spark):
    templates = {
        f"T{size}": [generate_text(size, size)] for size in (3, 6, 9, 17, 33, 70)
    }
    templates["repetitive"] = [
        f"{generate_text(1, 8)} {generate_text(2, 5)} {generate_text(1, 8)}"
    ]
    texts = [
        f"{generate_text(100, prefix_len)} {replace_random_words(text, prefix_len + suffix_len, n_edits)} {'la ' * suffix_len}"
        for [text] in templates.values()
        for n_edits in range(4)
        for prefix_len in (0, 1, 5, 90)
        for suffix_len in (0, 2, 7, 80)
    ]

    def find_best_match(text):
        words = text.split()
        return max(
            (dice(passage, template), name)
            for name, [template] in templates.items()
            for size in [len(template.split())]
            for start in range(max(len(words) - size, 0) + 1)
            for passage in (
                " ".join(words[start : start + size]),
                *[text] * (start == 0),
            )
        )

    expected = Counter(
        (n, *match)
        for n, match in enumerate(map(find_best_match, texts))
        if match[0] >= 0.8
    )
    scan_df = scan_licenses(table(spark, list(enumerate(texts))), templates)
    assert 100 < len(expected) < len(texts)
    assert (
        collect_multiset(scan_df.dropna().select("doc_id", "dice", "licenses"))
        == expected
    )


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(table(spark, [])).isEmpty()
    assert license_matches(table(spark, [(1, "All rights reserved.")]), {}).isEmpty()
    assert (
        scan_licenses(table(spark, [(1, "All rights reserved.")]), {}).first().licenses
        == ""
    )


def test_scans_sample_documents_without_python_udfs(spark, sample_dir):
    license_by_keyword = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword |= {
        "GNU General": "GPL-3.0",
        "All rights": "LicenseRef-All-Rights-Reserved",
    }
    scan_df = jobs.license_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|NestedLoop", get_executed_plan(scan_df))
    assert {row.doc_id: row.licenses for row in scan_df.collect()} == {
        row.doc_id: ",".join(
            sorted(
                name
                for keyword, name in license_by_keyword.items()
                if keyword in row.text
            )
        )
        for row in jobs.read_table(spark, sample_dir, "documents").collect()
    }
