"""Tests for license detection by sentence matching."""

from tests.llm.corpora import sorted_rows, documents
from tests.support import get_executed_plan, records
from tocsin.llm import jobs
from tocsin.llm.licenses import scan_licenses

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright\n * notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder may be used to endorse or promote products derived from it.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
]

CASES = {
    "Some text\nReleased under the MIT License.\nMore": ["MIT"],
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "CC-BY-NC",
        "All-Rights-Reserved",
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": [
        "CC-BY-SA"
    ],
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this '
    "file except in compliance with the License.": ["Apache-2.0"],
    "This program is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU\nGeneral Public License as published by the Free Software Foundation; either version "
    "2 of the License, or (at your option) any later version.": ["GPL-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a "
    "copy was not distributed, ask.": ["MPL-2.0"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later\nint main() {}": ["LGPL-2.1"],
    "Copyright (c) 2024 Somebody, all rights reserved": ["All-Rights-Reserved"],
    "This work has been released into the public domain.": ["Public-Domain"],
    "License: MIT\n\nThe manual is distributed under the GPLv3.": ["GPL-3.0", "MIT"],
    "\n * ".join(BSD): ["BSD-3-Clause"],
    "\n * ".join(BSD[:3]): ["BSD-2-Clause"],
    "\n * ".join(BSD[:2]): [],
    "\n\n".join(MIT): ["MIT"],
    "\n\n".join(reversed(MIT)): [],
    " One. Two. Three. ".join(MIT): ["MIT"],
    " One. Two. Three. Four. ".join(MIT): [],
    "This is not released under the MIT License.": [],
    "She studied at MIT and has a driving license.": [],
    "It was published under the MIT press imprint.": [],
}


def test_detects_licenses_from_sentences_and_their_order(spark):
    results = scan_licenses(documents(spark, CASES)).orderBy("doc_id").collect()
    assert dict(zip(CASES, (row.licenses for row in results))) == CASES
    assert all(row.license == next(iter(row.licenses), None) for row in results)
    assert results[3].category == "noncommercial"
    assert results[3].sentences == ["grants:CC-BY-NC", "rights-reserved"]


def test_detects_license_grant_late_in_long_sentence(spark):
    subject = (
        "The text, images, tables and all other material on this site and its mirrors"
    )
    cases = {
        f"{subject} are licensed under the MIT License.": ["MIT"],
        f"{'Café menus and ' * 20_000}maps are released under the GPLv3.": ["GPL-3.0"],
        f"{subject} are licensed under the MIT License, which is not copyleft.": [
            "MIT"
        ],
        f"{subject} are not licensed under the MIT License.": [],
        f"Ask whether {subject} are licensed under the MIT License.": [],
        f"{subject} are unavailable under the MIT License.": [],
    }
    results = scan_licenses(documents(spark, cases)).orderBy("doc_id").collect()
    assert [row.licenses for row in results] == list(cases.values())


def test_detects_license_at_end_of_edge_case_rows(spark, odd_rows):
    rows = [(doc_id, text and f"{text}\nLicense: ISC") for doc_id, text in odd_rows]
    result_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "license", "licenses"
    )
    assert sorted_rows(result_df) == sorted_rows(
        (n, "ISC", ["ISC"]) if text else (n, None, []) for n, text in rows
    )


def test_job_detects_declared_licenses_without_python_udfs(
    spark, sample_dir, sample_rows
):
    license_keywords = {
        "Apache-2.0": "apache",
        "GPL-3.0": "public",
        "CC-BY-NC": "by-nc",
        "MIT": "released",
        "All-Rights-Reserved": "reserved",
    }
    report_df = jobs.licenses(spark, sample_dir)
    assert not any(
        operator in get_executed_plan(report_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    detected = {
        row["doc_id"]: set(row["licenses"].split(",")) - {""}
        for row in records(report_df)
    }
    declared = {
        doc_id: {
            name
            for name, keyword in license_keywords.items()
            if keyword in (text or "").lower()
        }
        for doc_id, text in sample_rows
    }
    assert all(detected[doc_id] <= names for doc_id, names in declared.items())
    assert (
        sum(map(len, detected.values())) >= 0.95 * sum(map(len, declared.values())) > 0
    )
