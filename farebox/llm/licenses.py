"""Find licence statements in documents with ordered signature rules.

From the surest to the weakest, the rules look for an SPDX tag, a sentence of a
licence's own text or notice, a grant ("licensed under the ..."), and the name
of a licence.  A name that is also a program, a file format or an institute
counts only with the word licence or in a grant, so "stored in PostgreSQL" is no
finding.  A rule runs only on texts that hold its keyword.  Where findings
overlap, the surest stays, and of equally sure ones the longest: "GNU General
Public License, version 3" isn't reported as any version as well.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases whose words count wherever they stand together, and their labels.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Rules are matched against lower-case words with one space between them.  In the tables below, "#2.0" is a version
# number, with or without the word version and the zero, and "..." skips up to 150 words.

#: Label | keyword | sentence that only this licence's text or notice has.
SENTENCES = """
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0 | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ... furnished to do so the software is provided
x11 | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ... except as contained in this notice
ncsa | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ... redistributions of source code must retain
bsl-1.0 | hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
ofl-1.1 | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of the font software
isc | hereby granted | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
0bsd | hereby granted | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
postgresql | hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd | hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted ... neither the names? of
bsd-4-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted ... all advertising materials mentioning features
apache-1.1 | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted ... the end user documentation included with the redistribution
apache-2.0 | apache | licensed under the apache license #2.0 the license you may not use (?:this file|these files|this work|this software) except in compliance
apache-2.0 | apache | apache license version 2 0 january 2004
apache-2.0 | perpetual | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl | free software | free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0 | free software | free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | free software | free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (?:either )?version 3
lgpl | free software | free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
lgpl-2.1 | free software | free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 | free software | free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (?:either )?version 3
agpl-3.0 | free software | free software you can redistribute it and or modify it under the terms of the gnu affero general public license
gpl-2.0 | take away your freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
agpl-3.0 | copyleft | the gnu affero general public license is a free copyleft license for software and other kinds of works
lgpl-3.0 | lesser general | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
gfdl | free documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license #1.1
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license #2.0
epl-1.0 | eclipse | made available under the terms of the eclipse public license #1.0
epl-2.0 | eclipse | made available under the terms of the eclipse public license #2.0
cddl-1.0 | common development | the contents of this file are subject to the terms of the common development and distribution license
zlib | held liable | in no event will the authors be held liable for any damages arising from the use of this software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0-1.0 | dedicated the work | the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0 | waived all copyright | has waived all copyright and related or neighboring rights
python-2.0 | python software | this license agreement is between the python software foundation
artistic-1.0 | artistic control | the copyright holder maintains some semblance of artistic control over the development of the package
artistic-2.0 | artistic control | the copyright holder maintains some artistic control over the development of that package
perl | as perl | under the same terms as perl(?: itself)?
beerware | retain this notice | as long as you retain this notice you can do whatever you want with this stuff
ms-pl | accompanying software | this license governs use of the accompanying software if you use the software you accept this license
openssl | openssl | this product includes software developed by the openssl project
fsfap | any medium | copying and distribution of this file with or without modification are permitted in any medium without royalty
"""

#: Label | keyword | name that means a licence wherever it stands.
NAMES = """
gpl | gpl | (?:gnu )?gpl
gpl | general public | (?:gnu )?general public licen[cs]e
gpl-1.0 | gpl | (?:gnu )?gpl ?#1.0
gpl-1.0 | general public | (?:gnu )?general public licen[cs]e #1.0
gpl-2.0 | gpl | (?:gnu )?gpl ?#2.0
gpl-2.0 | general public | (?:gnu )?general public licen[cs]e #2.0
gpl-3.0 | gpl | (?:gnu )?gpl ?#3.0
gpl-3.0 | general public | (?:gnu )?general public licen[cs]e #3.0
gpl-2.0 | gnu org | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 | gnu org | gnu org licenses gpl 3 0
lgpl | lgpl | (?:gnu )?lgpl
lgpl | general public | (?:gnu )?(?:lesser|library) general public licen[cs]e
lgpl-2.0 | library general | (?:gnu )?library general public licen[cs]e #2.0
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?#2.1
lgpl-2.1 | lesser general | (?:gnu )?lesser general public licen[cs]e #2.1
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?#3.0
lgpl-3.0 | lesser general | (?:gnu )?lesser general public licen[cs]e #3.0
agpl | agpl | (?:gnu )?agpl
agpl | affero | (?:gnu )?affero general public licen[cs]e
agpl-3.0 | agpl | (?:gnu )?agpl ?#3.0
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e #3.0
gfdl | free documentation | (?:gnu )?free documentation licen[cs]e
gfdl-1.2 | free documentation | (?:gnu )?free documentation licen[cs]e #1.2
gfdl-1.3 | free documentation | (?:gnu )?free documentation licen[cs]e #1.3
apache-1.1 | apache | apache (?:software )?licen[cs]e #1.1
apache-2.0 | apache | apache (?:software )?licen[cs]e #2.0
apache-2.0 | apache org | apache org licenses license 2 0
mit | opensource org | opensource org licenses? mit
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|four clause bsd)
0bsd | bsd | (?:0bsd|zero clause bsd)
mit-0 | mit | mit no attribution
mpl-1.1 | mozilla | mozilla public licen[cs]e #1.1
mpl-2.0 | mozilla | mozilla public licen[cs]e #2.0
mpl | mozilla | mozilla public licen[cs]e
epl-1.0 | eclipse | eclipse public licen[cs]e #1.0
epl-2.0 | eclipse | eclipse public licen[cs]e #2.0
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e
cddl-1.0 | common development | common development and distribution licen[cs]e
cpl-1.0 | common public | common public licen[cs]e
cpal-1.0 | common public | common public attribution licen[cs]e
eupl-1.1 | european union | european union public licen[cs]e #1.1
eupl-1.2 | european union | european union public licen[cs]e #1.2
eupl | european union | european union public licen[cs]e
osl-3.0 | open software | open software licen[cs]e
afl-3.0 | academic free | academic free licen[cs]e
artistic | artistic | artistic licen[cs]e
artistic-1.0 | artistic | artistic licen[cs]e #1.0
artistic-2.0 | artistic | artistic licen[cs]e #2.0
bsl-1.0 | boost | boost software licen[cs]e
busl-1.1 | business source | business source licen[cs]e
sspl-1.0 | server side | server side public licen[cs]e
python-2.0 | python software | python software foundation licen[cs]e
ncsa | illinois | university of illinois (?:ncsa )?open source licen[cs]e
ms-pl | microsoft public | microsoft public licen[cs]e
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e
apsl-2.0 | apple public | apple public source licen[cs]e
ipl-1.0 | ibm public | ibm public licen[cs]e
qpl-1.0 | q public | q public licen[cs]e
ofl-1.1 | open font | (?:sil )?open font licen[cs]e
wtfpl | wtfpl | wtfpl
lppl-1.3c | latex project | latex project public licen[cs]e
odbl-1.0 | open database | open database licen[cs]e
odc-by-1.0 | open data commons | open data commons attribution
pddl-1.0 | open data commons | open data commons public domain dedication
cdla-permissive | community data | community data licen[cs]e agreement permissive
cdla-sharing | community data | community data licen[cs]e agreement sharing
ogl-3.0 | open government | open government licen[cs]e
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?
cc0-1.0 | cc0 | cc0(?: 1 0)?
cc0-1.0 | creative commons | creative commons zero
cc-by-4.0 | cc by | cc by 4 0
cc-by-3.0 | cc by | cc by 3 0
cc-by-sa | cc by | cc by sa(?: [1-4] [05])?
cc-by-nd | cc by | cc by nd(?: [1-4] [05])?
cc-by-nc | cc by | cc by nc(?: [1-4] [05])?
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] [05])?
cc-by | creative commons | creative commons attribution
cc-by-3.0 | creative commons | creative commons attribution 3 0
cc-by-4.0 | creative commons | creative commons attribution 4 0
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative|ation)?s
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative|ation)?s
cc-by | creativecommons org | creativecommons org licenses by
cc-by-sa | creativecommons org | creativecommons org licenses by sa
cc-by-nd | creativecommons org | creativecommons org licenses by nd
cc-by-nc | creativecommons org | creativecommons org licenses by nc
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd
cc0-1.0 | creativecommons org | creativecommons org publicdomain zero
public-domain | public domain | (?:released into|dedicated to|placed in|placed into) the public domain
all-rights-reserved | rights reserved | all rights reserved
proprietary | proprietary | proprietary and confidential
"""

#: Label | keyword | name that means a licence only where a licence is spoken of.
OTHER_MEANINGS = """
mit | mit | (?:mit|expat)
apache-2.0 | apache | apache ?#2.0
apache | apache | apache
bsd | bsd | bsd
isc | isc | isc
x11 | x11 | x11
mpl-2.0 | mpl | mpl ?#2.0
mpl | mpl | mpl
epl-2.0 | epl | epl ?#2.0
cddl-1.0 | cddl | cddl(?: 1 0)?
eupl | eupl | eupl
boost | boost | boost
elastic-2.0 | elastic | elastic
zlib | zlib | zlib(?: libpng)?
libpng | libpng | libpng
openssl | openssl | openssl
python-2.0 | python | (?:python|psf)
php-3.01 | php | php
ruby | ruby | ruby
postgresql | postgresql | postgresql
ncsa | ncsa | ncsa
unlicense | unlicense | (?:the )?unlicense
beerware | beerware | beerware
json | json | json
curl | curl | curl
vim | vim | vim
"""

GRANT = "(?:(?:re)?licen[cs]ed|released|distributed|published|available|covered) under (?:the )?(?:terms of )?(?:an? |the )?{}"
#: How sure a rule is that the text states this licence.
SPDX_TAG, SENTENCE, GRANTED, WITH_LICENSE, NAME = 0.99, 0.97, 0.95, 0.8, 0.6


class Rule(NamedTuple):
    label: str
    keyword: str
    score: float
    pattern: re.Pattern


class Finding(NamedTuple):
    start: int
    end: int
    score: float
    label: str


def _compiled(pattern: str) -> re.Pattern:
    pattern = pattern.replace(" ... ", " (?:[^ ]+ ){0,150}?")
    pattern = re.sub(r"#(\d)\.0", r"(?:version |ver |v ?)?\1(?: 0)?", pattern)
    pattern = re.sub(r"#(\d)\.(\d)", r"(?:version |ver |v ?)?\1 \2", pattern)
    return re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])")


def _entries(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split("|", 2)] for line in table.strip().splitlines()]


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, the surest first."""
    sentences, names, other = _entries(SENTENCES), _entries(NAMES), _entries(OTHER_MEANINGS)
    labels = sorted({label for label, _, _ in sentences + names + other})
    # A tag may join several licences: "MIT OR Apache-2.0".  The finding is the one in brackets.
    tag = "spdx license identifier (?:(?:[^ ]+ ){{1,5}}?(?:or|and) ){{0,4}}?({})"
    made = [(label, "spdx license", SPDX_TAG, tag.format(re.sub("[-.]", " ", label))) for label in labels]
    made += [(label, keyword, SENTENCE, sentence) for label, keyword, sentence in sentences]
    made += [(label, keyword, GRANTED, GRANT.format(name)) for label, keyword, name in names]
    # "Available under Python" is about a program; "licensed under" isn't, nor is anything with the word licence.
    made += [(label, keyword, GRANTED, f"{GRANT.format(name)}(?: style)? licen[cs]e|licen[cs]ed under (?:the )?{name}")
             for label, keyword, name in other]
    made += [(label, keyword, WITH_LICENSE, f"{name}(?: style)? licen[cs]e") for label, keyword, name in names + other]
    made += [(label, keyword, NAME, name) for label, keyword, name in names]
    return [Rule(label, keyword, score, _compiled(pattern)) for label, keyword, score, pattern in made]


_BASE_PATTERNS = [(phrase, label, _compiled(phrase)) for phrase, label in BASE.items()]
#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_SPACES = re.compile(b"  +")


def plain_words(text: bytes) -> str:
    """The lower-case words of a UTF-8 text with one space between them; one character for each byte."""
    return _SPACES.sub(b" ", text.translate(_WORD_BYTES)).strip(b" ").decode("latin-1")


def base_places(words: str) -> list[tuple[int, str]]:
    """Place and label of every base phrase, in order."""
    return sorted((m.start(), label) for phrase, label, pattern in _BASE_PATTERNS if phrase in words
                  for m in pattern.finditer(words))


def findings(words: str) -> list[Finding]:
    """What the rules find, in order; of overlapping findings only the surest, then longest."""
    held = {keyword: keyword in words for keyword in {rule.keyword for rule in rules()}}
    found = [Finding(*m.span(m.lastindex or 0), rule.score, rule.label)
             for rule in rules() if held[rule.keyword] for m in rule.pattern.finditer(words)]
    found.sort(key=lambda f: (-f.score, f.start - f.end, f.start))
    kept: list[Finding] = []
    for finding in found:
        # Kept findings don't overlap, so only the neighbours in order can reach into this one.
        at = bisect(kept, finding)
        if (at == 0 or kept[at - 1].end <= finding.start) and (at == len(kept) or kept[at].start >= finding.end):
            kept.insert(at, finding)
    return kept


_FOUND = "array<struct<first_word: bigint, last_word: bigint, label: string, score: double>>"
_COLUMNS = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
            f"labels string, score double, findings {_FOUND}")
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("findings", pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()),
                                     ("score", pa.float64())])))])


def _row(doc_id: int | None, text: bytes) -> dict:
    words = plain_words(text)
    base, found = base_places(words), findings(words)
    # Word numbers of all places in one walk through the text.
    number, before, reached = {}, 0, 0
    for place in sorted({p for p, _ in base} | {p for f in found for p in (f.start, f.end)}):
        before += words.count(" ", reached, place)
        number[place], reached = before, place
    labels = {label for _, label in base}
    return {
        "doc_id": doc_id, "n_words": words.count(" ") + 1 if words else 0, "n_base": len(base),
        "first_word": number[base[0][0]] if base else None, "last_word": number[base[-1][0]] if base else None,
        "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(labels | {f.label for f in found})),
        "score": max([NAME if base else 0.0, *(f.score for f in found)]),
        "findings": [{"first_word": number[f.start], "last_word": number[f.end], "label": f.label, "score": f.score}
                     for f in found]}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        yield pa.RecordBatch.from_pylist(
            [_row(doc_id.as_py(), text.as_py() or b"") for doc_id, text in zip(batch.column(0), texts)], schema=_ARROW)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of each document.

    Words are runs of ASCII letters and digits (A-Z in lower case) and non-ASCII
    characters.  Per row of ``docs`` (doc_id, text): ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``: number and outermost starts of the base
    phrases, in words; their ``base_labels``; all ``labels``, those of the rules
    too; the ``score`` of the surest finding (0: none); and the rules'
    ``findings`` with their first and last words.  A null text is empty; repeated
    rows are reported alike; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_scan, _COLUMNS)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
