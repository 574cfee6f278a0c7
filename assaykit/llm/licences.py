"""Find licence texts and notices by canonical digest.

A text is brought to a canonical form, in which case, punctuation, layout, copyright lines and equivalent spellings don't
matter, and its digest is looked up among the digests of known licences. Both whole documents and their single lines
are looked up, since a notice such as "Released under the MIT License." is one line of a longer text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.llm.corpus import ids_and_texts, read_table

#: Equivalent spellings, after punctuation became spaces: each is read as the second.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "favour": "favor",
    "copyright owner": "copyright holder",
    "https": "http",
    "per cent": "percent",
    "whilst": "while",
    "wilful": "willful",
    "fulfil ": "fulfill ",
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: SPDX identifier and text, with and without the licence's title.
LICENCE_TEXTS = [
    ("MIT", _MIT_GRANT),
    ("MIT", f"MIT License\n\n{_MIT_GRANT}"),
    ("MIT", f"The MIT License (MIT)\n\n{_MIT_GRANT}"),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_DISCLAIMER}"),
    ("ISC", f"ISC License\n\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_DISCLAIMER}"),
    ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}"),
    ("BSD-2-Clause", f"{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n\n{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_GRANT}\n\n{_BSD_NAMES}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n\n{_BSD_GRANT}\n\n{_BSD_NAMES}\n\n{_BSD_DISCLAIMER}"),
]

#: SPDX identifier and canonical digest of longer licences: the whole text, and the terms alone without the appendix on how
#: to apply them. The GNU licences also occur with an earlier postal address.
LICENCE_DIGESTS = [
    ("Apache-2.0", "6f8716b0d5285d7c798fdf27386b861a"),
    ("Apache-2.0", "aa27a00bf21a1a7199ce5a0c9a00d619"),
    ("Apache-2.0", "24048dc50541ad5999d08c4bd85303a9"),
    ("Artistic-1.0-Perl", "01297679267ad921516667ccd889865e"),
    ("BSD-3-Clause", "ddcd765ed0a3236bf96e15f76c36983a"),
    ("CC0-1.0", "93a180096f6cfcf2c0dd24f75c2eec48"),
    ("GFDL-1.2-only", "7a0a547ecac612b526676be523eacf80"),
    ("GFDL-1.2-only", "24be9c6858a0ff3bc16d33cf18f22a46"),
    ("GFDL-1.3-only", "7132e8380bc59358f27c3129a2136bf1"),
    ("GPL-1.0-only", "e64afbb3eb9ed9907294af675f791aba"),
    ("GPL-1.0-only", "90ded935d5d4d7be15cb85838b926d01"),
    ("GPL-1.0-only", "dbf3c47f5a8f127e58d08cabc1ebb916"),
    ("GPL-1.0-only", "21fa8693acc5194a648fe02e11f65a72"),
    ("GPL-1.0-only", "da6ee79e2b3619fa9cf017a4e072cc9b"),
    ("GPL-1.0-only", "42236161ea1873926dc3bcec91990f44"),
    ("GPL-2.0-only", "5e39ace6e62f5a7fe9c17b4da986ad8c"),
    ("GPL-2.0-only", "2e4e0f1b7d7072684b1887ca7b382d05"),
    ("GPL-2.0-only", "68380dbeadb093b94ecf563db7312db7"),
    ("GPL-2.0-only", "f2c06efe640b4a281cbe5337cdde80ab"),
    ("GPL-2.0-only", "70c464a39c71f0cdafe3dc20232bdb78"),
    ("GPL-2.0-only", "459b34d24dba24298fb60ff38db3a298"),
    ("GPL-3.0-only", "27c8195f8910e057ef8010f19d38cfcd"),
    ("GPL-3.0-only", "3594aad580f26ad5dc6b7e1d2428209e"),
    ("GPL-3.0-only", "0e920fc2c42b4578e7c7ef4039b992a8"),
    ("LGPL-2.0-only", "543c19e388c6e446f590fe18d12f757d"),
    ("LGPL-2.0-only", "9006d0863e10aaaff7a149b3846cb8b7"),
    ("LGPL-2.0-only", "c396ba2f94537628797123bc12cd2d6e"),
    ("LGPL-2.0-only", "97832943be1e344d51af5aee1b658e4f"),
    ("LGPL-2.0-only", "af540d7974eceaf34b7be1af9e625de2"),
    ("LGPL-2.0-only", "5322ffaf49256299c605497b34c37310"),
    ("LGPL-2.1-only", "b0e7e38dcad323959e0a8b93558f57d3"),
    ("LGPL-2.1-only", "5b999f09e01cbe45f9ba2db80d3c3b4f"),
    ("LGPL-2.1-only", "3054b3781b1af43f906dc753acad15ee"),
    ("LGPL-2.1-only", "eaf6afb73fc860a002bfbccbe6f07ce7"),
    ("LGPL-2.1-only", "b298897e481d7bf901ef482540e9c05f"),
    ("LGPL-2.1-only", "287023920f69eab8fd6f0aab57fbf4d6"),
    ("LGPL-3.0-only", "b31b7335bc37919e8cdd79154e04d88d"),
    ("MPL-1.1", "9fa8ae3e869a929215034d82982372b5"),
    ("MPL-2.0", "0d0c617863ffeb16c5cb1f094c2d68b2"),
]

#: One-line notices by the identifier of the licence they name.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

_COPYRIGHT_LINES = r"(?im)^[^\w\n©]{0,9}(?:copyright\b(?! notice| holder| owner| law)|\(c\)|©)[^\n]*(?:\n+[^\w\n]{0,9}all rights reserved\W*$)?"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces between them, without copyright lines, in one spelling."""
    text = F.regexp_replace(text, _COPYRIGHT_LINES, " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.trim(text)


def _known(spark: SparkSession, texts: list[tuple[str, str]], name: str) -> DataFrame:
    """One row per digest; the texts are constants of this module, so the table can be broadcast."""
    table = spark.createDataFrame(texts, f"{name} string, known string")
    return F.broadcast(table.groupBy(F.md5(canonical(F.col("known"))).alias("digest")).agg(F.min(name).alias(name)))


def find_licences(
    documents: DataFrame,
    texts: list[tuple[str, str]] = LICENCE_TEXTS,
    notices: list[tuple[str, str]] = NOTICES,
    digests: list[tuple[str, str]] = LICENCE_DIGESTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``licence_id``, ``notice_ids`` and the ``digest`` of its canonical text.

    ``licence_id`` is set if the entire text is a known licence or notice. ``notice_ids`` lists, sorted and once each, the
    licences that lines of the text name; it is empty if there are none. A null text counts as empty, which matches
    nothing. Other columns are ignored.
    """
    spark = documents.sparkSession
    lines = _known(spark, notices, "notice_id")
    known = {r["digest"]: r["notice_id"] for r in lines.collect()}
    by_digest = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    rows = ids_and_texts(documents, id_col, text_col)
    found = F.transform(F.split("text", "\n"), lambda line: by_digest[F.md5(canonical(line))])
    rows = rows.select("doc_id", F.md5(canonical(F.col("text"))).alias("digest"), F.array_sort(F.array_distinct(F.array_compact(found))).alias("notice_ids"))
    longer = spark.createDataFrame(digests, "licence_id string, digest string").select("digest", "licence_id")
    whole = _known(spark, [*texts, *notices], "licence_id").union(longer).groupBy("digest").agg(F.min("licence_id").alias("licence_id"))
    return rows.join(F.broadcast(whole), "digest", "left").select("doc_id", "licence_id", "notice_ids", "digest")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence or the notices of every document."""
    return find_licences(read_table(spark, data_dir, "documents"))
