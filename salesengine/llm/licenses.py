"""License detection by ordered signature rules.

Every license of a table gives one regular expression per way of naming it: an
SPDX tag, a grant ("licensed under the ..."), its title, or the name alone. Further
rules know characteristic sentences of the license texts, which often stand without
a name, declarations such as "license: MIT", and bare SPDX identifiers. A rule only
runs on texts that hold its keyword. Detections are taken in order of
priority, the surest way of naming first and then the longest; one that lies
inside a detection already taken is suppressed, so "affero general public
license" is not also a plain GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches
from salesengine.llm.words import folded_words
from salesengine.sources.tables import read_table

# Label, keyword, name and SPDX identifier of each license. Names and identifiers are
# patterns over lower-case words with single spaces between them. Labels leave out versions.
LICENSES = r"""
afl          | academic       | academic free license                                  | afl \d \d
agpl         | affero         | (?:gnu )?affero (?:general public )?license             | agpl \d \d
agpl         | agpl           | (?:gnu )?agpl(?: ?v?\d)?                                | agpl \d \d(?: or later| only)?
apache       | apache         | apache(?: software)?(?: license)?(?: version)?(?: 2(?: 0)?)? | apache \d \d
apsl         | apple          | apple public source license                            | apsl \d \d
artistic     | artistic       | (?:clarified )?artistic license(?: \d \d)?             | artistic \d \d
beerware     | beerware       | beerware(?: license)?                                  | beerware
bittorrent   | bittorrent     | bittorrent open source license                         | bittorrent \d \d
blueoak      | oak            | blue oak model license                                 | blueoak \d \d \d
boost        | boost          | boost software license                                 | bsl \d \d
bsd          | bsd            | (?:new |modified |revised |simplified )?(?:\d clause )?bsd(?: \d clause)? | bsd \d clause
busl         | business       | business source license                                | busl \d \d
bzip2        | bzip2          | bzip2 license                                          | bzip2 \d \d \d
cc-by        | cc by          | cc by(?: \d \d)?                                       | cc by \d \d
cc-by        | attribution    | creative commons attribution(?: \d \d)?                | cc by \d \d
cc-by-nc     | cc by nc       | cc by nc(?: \d \d)?                                    | cc by nc \d \d
cc-by-nc     | noncommercial  | creative commons attribution noncommercial             | cc by nc \d \d
cc-by-nc-nd  | cc by nc nd    | cc by nc nd(?: \d \d)?                                 | cc by nc nd \d \d
cc-by-nc-sa  | cc by nc sa    | cc by nc sa(?: \d \d)?                                 | cc by nc sa \d \d
cc-by-nd     | cc by nd       | cc by nd(?: \d \d)?                                    | cc by nd \d \d
cc-by-sa     | cc by sa       | cc by sa(?: \d \d)?                                    | cc by sa \d \d
cc-by-sa     | sharealike     | creative commons attribution sharealike                | cc by sa \d \d
cc0          | cc0            | cc0(?: 1 0)?(?: universal)?                            | cc0 1 0
cc0          | zero           | creative commons zero                                  | cc0 1 0
cddl         | cddl           | cddl(?: \d \d)?                                        | cddl \d \d
cddl         | distribution   | common development and distribution license            | cddl \d \d
cecill       | cecill         | cecill(?: [bc])?(?: free software license agreement)?  | cecill \d \d
commons-clause | clause       | commons clause(?: license condition)?                  | commons clause
cpal         | cpal           | cpal(?: \d \d)?                                        | cpal \d \d
cpl          | common         | common public license                                  | cpl \d \d
ecl          | educational    | educational community license                          | ecl \d \d
elastic      | elastic        | elastic license(?: \d \d)?                             | elastic \d \d
epl          | eclipse        | eclipse public license                                 | epl \d \d
eupl         | european       | european union public licen[cs]e                       | eupl \d \d
eupl         | eupl           | eupl(?: \d \d)?                                        | eupl \d \d
fair         | fair           | fair license                                           | fair
freetype     | freetype       | freetype (?:project )?license                          | ftl
gfdl         | documentation  | (?:gnu )?free documentation license                    | gfdl \d \d
gpl          | general        | (?:gnu )?general public license                        | gpl \d \d(?: or later| only)?
gpl          | gpl            | (?:gnu )?gpl(?: ?v?\d)?                                 | gpl \d \d(?: or later| only)?
hpnd         | historical     | historical permission notice and disclaimer            | hpnd
icu          | icu            | icu license                                            | icu
ijg          | jpeg           | independent jpeg group license                         | ijg
ipl          | ibm            | ibm public license                                     | ipl \d \d
isc          | isc            | isc(?: license)?                                       | isc
json         | json           | json license                                           | json
latex        | latex          | latex project public license                           | lppl \d \d
lgpl         | lesser         | (?:gnu )?lesser general public license                 | lgpl \d \d(?: or later| only)?
lgpl         | library        | (?:gnu )?library general public license                | lgpl \d \d(?: or later| only)?
lgpl         | lgpl           | (?:gnu )?lgpl(?: ?v?\d)?                                | lgpl \d \d(?: or later| only)?
libpng       | libpng         | libpng license                                         | libpng(?: \d \d)?
llama        | llama          | llama \d(?: \d)? community license                     | llama \d
mit          | mit            | mit(?: x11)?                                           | mit(?: 0)?
mpl          | mozilla        | mozilla public license                                 | mpl \d \d
mpl          | mpl            | mpl(?: ?v?\d(?: \d)?)?                                 | mpl \d \d
ms-pl        | microsoft      | microsoft public license                               | ms pl
ms-rl        | reciprocal     | microsoft reciprocal license                           | ms rl
mulan        | mulan          | mulan (?:psl|permissive software license)              | mulanpsl \d \d
ncsa         | illinois       | university of illinois ncsa open source license        | ncsa
nasa         | nasa           | nasa open source agreement                             | nasa \d \d
odbl         | database       | open (?:data commons open )?database license           | odbl \d \d
odc-by       | commons        | open data commons attribution license                  | odc by \d \d
ofl          | font           | (?:sil )?open font license                             | ofl \d \d
openssl      | openssl        | openssl license                                        | openssl
osl          | open           | open software license                                  | osl \d \d
pddl         | dedication     | public domain dedication and license                   | pddl \d \d
php          | php            | php license                                            | php \d \d
postgresql   | postgresql     | postgresql licen[cs]e                                  | postgresql
proprietary  | reserved       | all rights reserved                                    | licenseref proprietary
proprietary  | proprietary    | proprietary (?:software )?license                      | licenseref proprietary
psf          | python         | python software foundation license                     | psf \d \d
public-domain | domain        | public domain                                          | licenseref public domain
qpl          | public         | q public license                                       | qpl \d \d
openrail     | openrail       | (?:creativeml |bigscience )?openrail(?: [ms]+)?        | licenseref openrail
ruby         | ruby           | ruby license                                           | ruby
sleepycat    | sleepycat      | sleepycat license                                      | sleepycat
sspl         | server         | server side public license                             | sspl \d \d
unicode      | unicode        | unicode (?:license|terms of use)                       | unicode \d \d
unlicense    | unlicense      | unlicense                                              | unlicense
upl          | universal      | universal permissive license                           | upl \d \d
vim          | vim            | vim license                                            | vim
w3c          | w3c            | w3c software(?: notice and)? license                   | w3c
wtfpl        | wtfpl          | wtfpl(?: \d)?                                          | wtfpl
x11          | x11            | x11 license                                            | x11
zlib         | zlib           | zlib(?: libpng)? license                               | zlib
zope         | zope           | zope public license                                    | zpl \d \d
"""

# The ways to name a license, surest first: pattern around name or identifier, and confidence.
FORMS = (
    ("spdx license identifier {spdx}", 1.0),
    ("(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the )?"
     "(?:terms of )?(?:the )?{name}(?: licen[cs]e)?(?: version \\d(?: \\d)?)?", 0.95),
    ("{name} licen[cs]e(?: version \\d(?: \\d)?)?", 0.85),
    ("{name} version \\d(?: \\d)?", 0.8),
    ("{name}", 0.6),
)
# Names that are everyday words count only within a longer form.
PLAIN_WORDS = {"mit", "apache", "isc", "bsd"}

# Characteristic sentences of license texts, in lower-case words with single spaces. Where
# one continues another, the longer one counts.
SENTENCES = """
0bsd         | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
apache       | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache       | software distributed under the license is distributed on an as is basis
apache       | this product includes software developed by the apache software foundation
artistic     | the intent of this document is to state the conditions under which a package may be copied
beerware     | as long as you retain this notice you can do whatever you want with this stuff
blueoak      | each contributor licenses you to do everything with this software that would otherwise infringe
boost        | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
bsd          | redistribution and use in source and binary forms
bsd          | redistributions of source code must retain the above copyright notice
bsd          | redistributions in binary form must reproduce the above copyright notice
busl         | the right to copy modify create derivative works redistribute and make non production use of the licensed work
cc0          | the person who associated a work with this deed has dedicated the work to the public domain
commons-clause | the license does not grant to you the right to sell the software
elastic      | you may not provide the software to third parties as a hosted or managed service
fair         | usage of the works is permitted provided that this instrument is retained with the works
hpnd         | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
ijg          | this software is based in part on the work of the independent jpeg group
isc          | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc          | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
json         | the software shall be used for good not evil
mit          | permission is hereby granted free of charge
mit          | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
ncsa         | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
ofl          | permission is hereby granted free of charge to any person obtaining a copy of the font software
openssl      | this product includes software developed by the openssl project
php          | this product includes php software freely available from
postgresql   | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
unicode      | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
unicode      | permission is hereby granted free of charge to any person obtaining a copy of data files and any associated documentation
unlicense    | this is free and unencumbered software released into the public domain
unlicense    | anyone is free to copy modify publish use compile sell or distribute this software
upl          | permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data
wtfpl        | everyone is permitted to copy and distribute verbatim or modified copies of this license document
x11          | the name of the x consortium shall not be used in advertising
zlib         | the origin of this software must not be misrepresented
zlib         | altered source versions must be plainly marked as such
"""
# Identifiers that count without "license" beside them, if written as one word.
IDENTIFIERS = """
0bsd         | 0bsd      | 0bsd
afl          | afl       | afl [123] [012]
apache       | apache    | apache (?:1 [01]|2 0)
artistic     | artistic  | artistic [12] 0
boost        | bsl       | bsl 1 0
bsd          | bsd       | bsd [1-4] clause
ecl          | ecl       | ecl [12] 0
epl          | epl       | epl [12] 0
gfdl         | gfdl      | gfdl 1 [123]
mit          | mit       | mit 0
ms-pl        | ms        | ms pl
ms-rl        | ms        | ms rl
odbl         | odbl      | odbl 1 0
ofl          | ofl       | ofl 1 [01]
osl          | osl       | osl [123] [01]
pddl         | pddl      | pddl 1 0
psf          | psf       | psf 2 0
upl          | upl       | upl 1 0
"""
# How declarations and identifiers are written in the text itself.
_DECLARED = re.compile(rb"licen[cs]e[\"'*]*\s*[:=].*", re.IGNORECASE | re.DOTALL)
_ONE_WORD = re.compile(rb"[A-Za-z0-9.-]+")
_WORD = re.compile(rb"[A-Za-z0-9\x80-\xff]+")
# A notice that says nothing about the license where a license text grants rights.
_RESERVED = b" reserved"

# Phrases that always count, wherever their words stand in a row.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    confidence: float
    written: re.Pattern[bytes] | None = None
    sentence: bool = False


def _columns(table: str) -> list[list[str]]:
    # Bars between alternatives have no space after them, bars between columns do.
    return [re.split(r"\s+\| +", line.strip()) for line in table.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules, highest priority first; within a form in the order of the table."""
    def rule(label: str, keyword: str, words: str, confidence: float, **more) -> Rule:
        return Rule(label, f" {keyword}".encode(), re.compile(f"(?<= )(?:{words})(?= )".encode()), confidence, **more)

    table = _columns(LICENSES)
    rules = [rule(label, words, words, 0.9, sentence=True) for label, words in _columns(SENTENCES)]
    rules += [rule(label, keyword, f"licen[cs]e (?:{name}|{spdx})", 0.9, written=_DECLARED)
              for label, keyword, name, spdx in table]
    rules += [rule(label, keyword, words, 0.8, written=_ONE_WORD) for label, keyword, words in _columns(IDENTIFIERS)]
    for form, confidence in FORMS:
        for label, keyword, name, spdx in table:
            if form == "{name}" and label in PLAIN_WORDS:
                continue
            words = form.format(name=f"(?:{name})", spdx=f"(?:{spdx})")
            key = "spdx" if "{spdx}" in form else keyword
            rules.append(rule(label, key, words, confidence))
    return rules


@dataclass(frozen=True)
class Detection:
    """A license named by words ``first`` to ``last`` of a text, counted from 0."""

    label: str
    first: int
    last: int
    confidence: float


class Intervals:
    """Intervals of which none contains another, ordered by start and so by end too."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Take an interval, unless one that is there contains it; those that it contains go."""
        i = bisect_right(self.starts, start)
        if i and self.ends[i - 1] >= end:
            return False
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first:last] = [start]
        self.ends[first:last] = [end]
        return True


class LicenseScanner:
    """Finds license statements in one text at a time."""

    def __init__(self):
        self.rules = signature_rules()
        self.keywords = sorted({rule.keyword for rule in self.rules})
        self.base = [(label, re.compile(f"(?<= ){phrase}(?= )".encode()))
                     for phrase, label in BASE_PHRASES.items()]

    def scan(self, text: bytes) -> tuple[int, list[Detection], list[Detection]]:
        """Number of words, places of the base phrases, and detections by the rules."""
        words = folded_words(text)
        joined = b" %b " % b" ".join(words)

        starts: list[int] = []

        def place(label: str, start: int, end: int, confidence: float) -> Detection:
            if not starts:
                starts.extend(accumulate((len(word) + 1 for word in words), initial=1))
            return Detection(label, bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1, confidence)

        base = []
        if b" license " in joined:
            base = [place(label, m.start(), m.end(), 1.0)
                    for label, pattern in self.base for m in pattern.finditer(joined)]
        spans: list[tuple[int, int]] = []

        def as_written(rule: Rule, start: int, end: int) -> bool:
            if rule.written is None:
                return True
            if not spans:
                spans.extend(m.span() for m in _WORD.finditer(text))
            found = place(rule.label, start, end, rule.confidence)
            return rule.written.fullmatch(text, spans[found.first][0], spans[found.last][1]) is not None

        present = {k for k in self.keywords if k in joined}
        hits = [(-rule.confidence, m.start() - m.end(), rank, m.start(), m.end(), rule)
                for rank, rule in enumerate(self.rules if present else ()) if rule.keyword in present
                for m in rule.pattern.finditer(joined) if as_written(rule, m.start(), m.end())]
        taken: list[tuple[int, int, Rule]] = []
        outer = Intervals()
        for *_, start, end, rule in sorted(hits, key=lambda hit: hit[:4]):
            if outer.add(start, end):
                taken.append((start, end, rule))
        if any(rule.sentence for *_, rule in taken):
            taken = [t for t in taken if t[2].keyword != _RESERVED]
        taken.sort(key=lambda t: t[:2])
        return len(words), base, [place(rule.label, a, b, rule.confidence) for a, b, rule in taken]


@lru_cache(maxsize=1)
def license_scanner() -> LicenseScanner:
    """The scanner of this Python process; compiling its rules takes a moment."""
    return LicenseScanner()


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements of each whole text.

    Returns the id, ``n_words``, ``base`` and ``detections``: arrays of (label, first
    word, last word, confidence), the first for the phrases that always count and the
    second for what the rules found after suppression. Null counts as empty, and an
    empty text has neither. Repeated rows are scanned each.
    """
    limit_batches()
    place = "array<struct<label: string, first: bigint, last: bigint, confidence: double>>"
    places = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()),
                                 ("last", pa.int64()), ("confidence", pa.float64())]))

    @F.arrow_udf(f"struct<n_words: bigint, base: {place}, detections: {place}>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = license_scanner()
        counts, base, found = zip(*(scanner.scan(t.as_py() or b"") for t in texts)) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), *(pa.array([[vars(d) for d in row] for row in part], places)
                                             for part in (base, found))],
            ["n_words", "base", "detections"])

    return (docs.select(F.col(id_col), scan(F.col(text_col).cast("binary")).alias("scan"))
                .select(id_col, "scan.*"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the licenses it names, where its well-known phrases stand, and how sure that is."""
    found = license_scan(read_table(spark, data_dir, "documents"))
    base, labels = F.col("base.label"), F.concat("base.label", "detections.label")
    surest = F.array_max(F.concat("base.confidence", "detections.confidence"))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first").alias("first_word"), F.array_max("base.first").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.coalesce(surest, F.lit(0.0)).alias("score"), "detections")
