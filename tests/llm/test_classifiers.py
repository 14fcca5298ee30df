"""Language, licence and domain of made-up texts, and held-out accuracy on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.llm.language_id import identify_languages, train_languages
from lodestar.llm.license_scan import scan_licenses
from lodestar.llm.source_mixing import fit_rates, labelled_domains, mixing_rates, train_domains, domain_posteriors
from lodestar.tables import load


def test_languages_held_out(spark, sf_small):
    documents = load(spark, sf_small, "documents").where("lang is not null and text is not null")
    model = train_languages(documents.where("doc_id % 2 = 0").selectExpr("doc_id AS id", "text", "lang AS language"))
    held = documents.where("doc_id % 2 = 1")
    texts = held.selectExpr("doc_id AS id", "text", "CAST(NULL AS STRING) AS declared", "CAST(NULL AS STRING) AS host")
    right = identify_languages(texts, *model).join(held.selectExpr("doc_id AS id", "lang"), "id").where("language = lang").count()
    assert right >= 0.97 * held.count()
    odd = spark.createDataFrame([(1, "Привет, как дела сегодня", None, None), (2, None, "en", "a.example"), (3, "", None, None),
                                 (3, "12 34", "en-GB", None)], "id long, text string, declared string, host string")
    assert [r.accepted for r in identify_languages(odd, *model).collect()] == [False] * 4
    assert identify_languages(odd.limit(0), *model).count() == 0


def test_licenses(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that "
           "the following conditions are met:\n")
    rows = [(1, "Some text\nReleased under the MIT License.\nMore"), (2, None), (3, ""), (4, bsd),
            (5, "Licensed under CC BY-NC 4.0. All rights reserved."), (6, "not licensed under the MIT License at all")]
    got = {r.id: (r.licenses, r.sentences) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["MIT"], ["mit-name"]), 2: ([], []), 3: ([], []), 4: ([], ["bsd-grant"]), 6: ([], []),
                   5: (["all-rights-reserved", "CC-BY-NC-4.0"], ["cc-by-nc-4.0", "all-rights-reserved"])}


# The notices that the licences' publishers ask to be put into files; holders and years are made up for the test.
_GNU = ("This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU {1} as published by\n"
        "the Free Software Foundation{2} either version {3} of the License, or\n(at your option) any later version.\n")
_BSD = ("Copyright (c) 2020, A. Holder\n\nRedistribution and use in source and binary forms, with or without\nmodification, are "
        "permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above "
        "copyright notice, this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must "
        "reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
        "   and/or other materials provided with the distribution.\n")
NOTICES = [
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
                "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2-or-later", _GNU.format(";", "General Public License", ";", "2")),
    ("GPL-3-or-later", _GNU.format(":", "General Public License", ",", "3")),
    ("LGPL-2.1-or-later", _GNU.format(";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-3-or-later", _GNU.format(":", "Lesser General Public License", ",", "3")),
    ("AGPL-3-or-later", _GNU.format(":", "Affero General Public License", ",", "3")),
    ("MIT", "Copyright (c) 2020 A. Holder\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this "
            "software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including "
            "without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the "
            "Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe "
            "above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."),
    ("ISC", "Copyright (c) 2020 A. Holder\n\nPermission to use, copy, modify, and distribute this software for any\npurpose with or "
            "without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse "
                            "or promote products derived from\n   this software without specific prior written permission.\n"),
    ("BSD-3-Clause", _BSD + "\n3. Neither the name of Made-Up Labs, Inc. nor the names of its\n   contributors may be used to endorse "
                            "or promote products derived from\n   this software without specific prior written permission.\n"),
    ("GPL-2", "you can redistribute it and/or modify it under the terms of version 2 of the\nGNU General Public License as published "
              "by the Free Software Foundation."),
    ("MIT", "SPDX-License-Identifier: MIT\n\nint main() {}"),
    ("GPL-2.0-only", "/* SPDX-License-Identifier: GPL-2.0-only */\nint main() {}"),
    ("Apache-2.0", "                                 Apache License\n                           Version 2.0, January 2004\n"
                   "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS"),
    ("Apache-2.0", "Copyright 2020 A. Holder\n\nLicensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this "
                   "file except in compliance with the License.\nYou may obtain a copy of the License at\n"),
    ("BSL-1.0", "Copyright A. Holder 2020.\nDistributed under the Boost Software License, Version 1.0.\n(See accompanying file)"),
    ("public-domain", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-SA-3.0", "This work is licensed under the Creative Commons\nAttribution-NonCommercial-ShareAlike 3.0 Unported License. "
                        "To view a copy"),
    ("CC-BY-ND-2.5", "This work is licensed under a Creative Commons Attribution-NoDerivs 2.5 License."),
]


def test_published_notices(spark):
    """Each notice is recognised as plain text and as a comment."""
    texts = [text for _, notice in NOTICES for text in (notice, "# " + notice.replace("\n", "\n# "))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.licenses for r in scan_licenses(rows).collect()}
    assert got == {i: [NOTICES[i // 2][0]] for i in range(len(texts))}


def test_domains_held_out(spark, sf_small):
    documents, labels = load(spark, sf_small, "documents"), load(spark, sf_small, "labels")
    labelled = labelled_domains(documents, labels)
    posteriors = domain_posteriors(documents, train_domains(labelled.where("id % 2 = 0")))
    best = F.expr("array_max(transform(map_entries(posterior), e -> struct(e.value, e.key))).key")
    held = posteriors.join(labelled.where("id % 2 = 1"), "id")
    assert held.where(best == F.col("domain")).count() >= 0.85 * held.count()


def test_rates_reach_targets(spark):
    rows = [(i, 100 + i, {"a": p, "b": 1 - p}) for i, p in enumerate([1.0, 0.9, 0.5, 0.2, 0.0] * 20)]
    table = spark.createDataFrame(rows, "id long, tokens long, posterior map<string,double>")
    rated = fit_rates(table, {"a": 3, "b": 1}).collect()
    a, b = (sum(r.rate * r.tokens * r.posterior[d] for r in rated) for d in "ab")
    assert a / (a + b) == pytest.approx(0.75, abs=0.01) and min(r.rate for r in rated) >= 0


def test_a_domain_without_tokens_takes_no_others_away(spark):
    rows = [(i, 100, {"a": float(i % 4 > 0), "b": float(i % 4 == 0), "c": 0.0}) for i in range(80)]
    table = spark.createDataFrame(rows, "id long, tokens long, posterior map<string,double>")
    rated = fit_rates(table, {"a": 0.6, "b": 0.3, "c": 0.1}).collect()
    assert {round(r.rate, 6) for r in rated if r.id % 4} == {0.8} and {round(r.rate, 6) for r in rated if r.id % 4 == 0} == {1.2}
    assert rated[0].missed == pytest.approx(0.1)


def test_texts_without_any_language(spark):
    texts = spark.createDataFrame([(1, "some text", None, None), (2, None, "en", "a.example")], "id long, text string, declared string, host string")
    model = train_languages(texts.selectExpr("id", "text", "CAST(NULL AS STRING) AS language"))
    assert [(r.language, r.accepted) for r in identify_languages(texts, *model).collect()] == [(None, False)] * 2


def test_mixing_without_documents_or_labels(spark):
    documents = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "id long, text string, domain string")
    assert mixing_rates(documents, none, {"a": 1.0}).count() == 0
    some = spark.createDataFrame([(1, "x y", "a"), (2, "z", "b")], "id long, text string, domain string")
    assert [r.rate for r in mixing_rates(documents, some, {"a": 1.0}).collect()] == [0.0, 0.0]
    assert mixing_rates(documents.limit(0), some, {"a": 1.0}).count() == 0
