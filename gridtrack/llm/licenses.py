"""License statements in texts: ordered signature rules behind a keyword filter."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtrack.llm.common import utf8

#: Bytes that are no part of a word become spaces, A-Z becomes a-z.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

#: Phrases that are always reported where their words stand, whatever other rules say of the place.
PLAIN_PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Versions and keywords of the Creative Commons licenses.
CC = ("1 0", "2 0", "2 5", "3 0", "4 0")
CC_KEYWORDS = ("creative commons", "creativecommons", "cc by", "cc attribution")

#: License families: label, keywords, the name as a pattern, identifiers that name it only after "under" or in an SPDX line, versions.
#: Every match of name or identifier contains one of the keywords. A space stands for each dot or hyphen.
FAMILIES = (
    ("agpl", ("affero", "agpl"), r"(?:gnu )?affero (?:general public license|gpl)|(?:gnu )?agpl", "", ("1 0", "3 0", "3")),
    ("apache", ("apache",), r"apache(?: software)? license|apache org licenses license|apache(?= v?(?:1 [01]|2 0)(?! \d))", r"apache(?= (?:version |v ?)?[12])", ("1 0", "1 1", "2 0", "2")),
    ("artistic", ("artistic",), r"artistic license", "artistic(?= [12] 0)", ("1 0", "2 0")),
    ("bsd", ("bsd",), r"(?:new |modified |simplified )?bsd(?: style)? license|bsd(?= \d clause)", "bsd", ("0 clause", "1 clause", "2 clause", "3 clause", "4 clause")),
    ("bsd-0-clause", ("0bsd", "zero clause"), r"0bsd|(?:bsd zero clause|zero clause bsd)(?: license)?", "", ()),
    ("bsd-2-clause", ("clause bsd",), r"(?:2|two) clause bsd(?: license)?", "", ()),
    ("bsd-3-clause", ("clause bsd",), r"(?:3|three) clause bsd(?: license)?", "", ()),
    ("bsl", ("boost", "bsl"), r"boost software license", "bsl", ("1 0",)),
    ("cc-by-nc-nd", CC_KEYWORDS, r"(?:creative commons|cc|creativecommons org licenses) (?:attribution non ?commercial no ?deriv(?:ative|ative work)?s|by nc nd)", "", CC),
    ("cc-by-nc-sa", CC_KEYWORDS, r"(?:creative commons|cc|creativecommons org licenses) (?:attribution non ?commercial share ?alike|by nc sa)", "", CC),
    ("cc-by-nc", CC_KEYWORDS, r"(?:creative commons|cc|creativecommons org licenses) (?:attribution non ?commercial|by nc)", "", CC),
    ("cc-by-nd", CC_KEYWORDS, r"(?:creative commons|cc|creativecommons org licenses) (?:attribution no ?deriv(?:ative|ative work)?s|by nd)", "", CC),
    ("cc-by-sa", CC_KEYWORDS, r"(?:creative commons|cc|creativecommons org licenses) (?:attribution share ?alike|by sa)", "", CC),
    ("cc-by", CC_KEYWORDS, r"(?:creative commons|cc|creativecommons org licenses) (?:attribution|by)", "", CC),
    ("cc0", ("cc0", "creative commons zero"), r"(?:creative commons )?cc0(?: universal)?|creative commons zero", "", ("1 0",)),
    ("cddl", ("distribution license", "cddl"), r"common development and distribution license|cddl", "", ("1 0", "1 1")),
    ("cecill", ("cecill",), r"cecill(?: license)?", "", ("1 0", "2 0", "2 1")),
    ("epl", ("eclipse", "epl"), r"eclipse public license", "epl", ("1 0", "2 0")),
    ("eupl", ("european union", "eupl"), r"european union public licen[cs]e|eupl", "", ("1 0", "1 1", "1 2")),
    ("gfdl", ("free documentation", "gfdl"), r"(?:gnu )?free documentation license|gfdl", "", ("1 1", "1 2", "1 3")),
    ("gpl", ("general public license", "gpl"), r"(?:gnu )?(?:general public license|gpl)", "", ("1", "1 0", "2", "2 0", "3", "3 0")),
    ("isc", ("isc",), r"isc license", "isc", ()),
    ("lgpl", ("lesser general", "library general", "lgpl"), r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "", ("2", "2 0", "2 1", "3", "3 0")),
    ("mit", ("mit", "expat"), r"(?:mit|expat)(?: x11)? license", "mit", ()),
    ("mpl", ("mozilla", "mpl"), r"mozilla public license|mpl(?= v?[12] \d)", "mpl", ("1 0", "1 1", "2 0")),
    ("ms-pl", ("microsoft", "ms pl"), r"microsoft public license|ms pl", "", ()),
    ("odbl", ("database license", "odbl"), r"open (?:data commons )?(?:open )?database license|odbl", "", ("1 0",)),
    ("ofl", ("open font", "ofl"), r"(?:sil )?open font license", "ofl", ("1 0", "1 1")),
    ("psf", ("python software", "psf"), r"python software foundation license", "psf", ("2", "2 0")),
    ("unlicense", ("unlicense",), r"the unlicense", "unlicense", ()),
    ("wtfpl", ("what the", "wtfpl"), r"do what the \w+ you want to public license|wtfpl", "", ("1", "2")),
    ("zlib", ("zlib",), r"zlib(?: libpng)? license", "zlib", ()),
    ("zpl", ("zope", "zpl"), r"zope public license", "zpl", ("1 1", "2 0", "2 1")),
)

#: What may stand between a license's name and its version.
LINK = r"(?: license)?(?: as published by the free software foundation(?: either)?)?(?: version | v ?|v| |)"

#: The keyword of SPDX lines.
SPDX = "spdx license identifier"

#: Addresses that are followed by a license's name.
SITES = r"(?:(?:opensource|spdx) org licenses?|choosealicense com licenses)"

#: How a statement may name a license, most telling first: priority, confidence and pattern around the name.
#: An SPDX line may join several licenses; each has its own place.
STATEMENTS = (
    (0, 1.0, SPDX + r" (?:(?:{any})(?: \d+)*(?: clause)?(?: only| or later)?(?: with(?: [^ ]+){{1,5}}?)? (?:or|and) )*?(?P<place>{name})"),
    (1, 0.95, r"(?:(?:licensed|released|distributed|published|available|covered) under (?:an? |the )?(?:terms of (?:the )?)?|" + SITES + r" )(?:{name})"),
    (2, 0.8, r"(?:{name})"),
)

#: What license texts and notices say: label, keyword, pattern. Every match contains the keyword.
SENTENCES = (
    ("agpl", "remotely through a computer network", r"offer all users interacting with it remotely through a computer network"),
    ("agpl-3.0", "network server software", r"free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community in the case of network server software"),
    ("afl", "academic free", r"academic free license"),
    ("apache", "apache software foundation", r"this product includes software developed (?:by|at) the apache software foundation"),
    ("apache-2.0", "in compliance with the license", r"you may not use this (?:file|work|software) except in compliance with the license"),
    ("apache-2.0", "agreed to in writing", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2.0", "each contributor hereby grants", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apsl", "apple public source", r"apple public source license"),
    ("artistic-1.0", "package may be copied", r"intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "package may be copied", r"terms under which a given free software package may be copied modified distributed"),
    ("beerware", "beer", r"beer ?ware license|you can buy me a beer in return"),
    ("bitstream-vera", "bitstream vera", r"bitstream vera is a trademark of bitstream"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model license(?: 1 0 0)?"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", r"redistributions of source code must retain the(?: above)? copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the(?: above)? copyright notice"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of(?: [^ ]+){1,15} (?:nor|or) the names of (?:its|their) contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1.0", "person or organization obtaining", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("busl", "business source", r"business source license"),
    ("busl-1.1", "busl 1 1", r"busl 1 1"),
    ("busl", "non production use", r"redistribute and make non production use of the licensed work"),
    ("cc", "creativecommons org", r"to view a copy of this license visit (?:https? )?(?:www )?creativecommons org"),
    ("cc-by", "appropriate credit", r"you must give appropriate credit provide a link to the license and indicate if changes were made"),
    ("cc-nc", "commercial purposes", r"you may not use (?:the material|this work) for commercial purposes"),
    ("cc-nd", "modified material", r"if you remix transform or build upon the material you may not distribute the modified material"),
    ("cc-sa", "your contributions under", r"you must distribute your contributions under the same license as the original"),
    ("cc0", "with this deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0-1.0", "publicdomain zero", r"creativecommons org publicdomain zero 1 0"),
    ("cddl", "common development", r"subject to the terms of the common development and distribution license"),
    ("cdla", "community data license", r"community data license agreement(?: permissive| sharing)?"),
    ("cecill", "licence cecill", r"(?:régi par|soumis à) la licence cecill"),
    ("cecill-b", "cecill b", r"cecill b"),
    ("cecill-c", "cecill c", r"cecill c"),
    ("commons-clause", "commons clause", r"commons clause"),
    ("commons-clause", "right to sell", r"does not grant to you the right to sell the software"),
    ("confluent", "confluent community", r"confluent community license"),
    ("cpal", "common public attribution", r"common public attribution license"),
    ("cpl", "common public license", r"common public license"),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("ecl", "educational community", r"educational community license"),
    ("elastic", "elastic license", r"elastic license"),
    ("elastic", "hosted or managed service", r"you may not provide the software to third parties as a hosted or managed service"),
    ("epl", "eclipse public", r"accompanying materials are made available under the terms of the eclipse public license"),
    ("epl", "eclipse public", r"provided under the terms of this eclipse public license"),
    ("etalab", "licence ouverte", r"licence ouverte(?: open licence)?"),
    ("freetype", "freetype", r"(?:the )?freetype (?:project )?license"),
    ("gfdl", "free documentation", r"copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl", "is free software", r"this program is free software you can redistribute it and or modify it"),
    ("gpl", "general public license", r"you should have received a copy of the gnu general public license"),
    ("gpl-2.0", "take away your freedom", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "take away your freedom", r"the licenses for most software and other practical works are designed to take away your freedom"),
    ("hippocratic", "hippocratic", r"hippocratic license"),
    ("hpnd", "and its documentation", r"permission to use copy modify (?:and )?distribute(?: and sell)? this software and its documentation for any purpose"),
    ("ijg", "jpeg group", r"based in part on the work of the independent jpeg group"),
    ("imagemagick", "imagemagick", r"imagemagick license"),
    ("info-zip", "info zip", r"info zip license"),
    ("ipl", "ibm public", r"ibm public license"),
    ("isc", "for any purpose", r"permission to use copy modify and(?: or)? distribute this software for any purpose"),
    ("json", "good not evil", r"the software shall be used for good not evil"),
    ("lgpl", "is free software", r"this library is free software you can redistribute it and or modify it"),
    ("lgpl-2.1", "lesser gpl", r"this is the first released version of the lesser gpl"),
    ("lgpl-3.0", "incorporates the terms", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("libpng", "png", r"libpng license|png reference library license"),
    ("llama", "community license", r"llama (?:\d(?: \d)? )?community license"),
    ("lppl", "latex project", r"latex project public license"),
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "substantial portions", r"this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl", "copy of the mpl", r"if a copy of the mpl was not distributed with this file"),
    ("mpl-1.1", "mozilla", r"contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license v 2 0"),
    ("ms-rl", "reciprocal license", r"microsoft reciprocal license"),
    ("mulan", "mulan", r"mulan (?:permissive software license|psl)"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("nlod", "open government data", r"norwegian licen[cs]e for open government data"),
    ("npl", "netscape public", r"netscape public license"),
    ("odbl", "opendatacommons", r"opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", r"opendatacommons org licenses by"),
    ("odc-by", "open data commons attribution", r"open data commons attribution license"),
    ("ofl", "font software", r"this font software is licensed under the sil open font license"),
    ("ofl", "reserved font name", r"no modified version of the font software may use the reserved font name"),
    ("ogl", "open government licen", r"open government licen[cs]e"),
    ("openrail", "rail", r"(?:creativeml |bigscience |bigcode )?open ?rail(?: m)?(?: license)?"),
    ("openssl", "openssl", r"openssl license|developed by the openssl project for use in the openssl toolkit"),
    ("osl", "open software license", r"open software license"),
    ("pddl", "public domain dedication and license", r"public domain dedication and license"),
    ("pddl", "opendatacommons", r"opendatacommons org licenses pddl"),
    ("perl", "as perl itself", r"under the same terms as perl itself"),
    ("php", "php", r"php license|this product includes php software"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|perimeter|strict|free trial|internal use)(?: license)?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("postgresql", "university of california be liable", r"in no event shall the university of california be liable to any party"),
    ("proprietary", "without permission", r"may not be (?:reproduced|copied|distributed)(?: [^ ]+){0,6} without permission"),
    ("proprietary", "may be reproduced", r"no part of this (?:publication|book|document|work|website) may be reproduced"),
    ("proprietary", "unauthori", r"unauthori[sz]ed (?:copying|reproduction|duplication|distribution) of this (?:file|software|document|work)"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("psf", "psf", r"psf is making python available to licensee"),
    ("public-domain", "public domain", r"(?:dedicated|released|placed|is) (?:to|into|in) the public domain"),
    ("public-domain", "publicdomain mark", r"creativecommons org publicdomain mark"),
    ("qpl", "q public", r"q public license"),
    ("redis", "redis source", r"redis source available license"),
    ("rpl", "reciprocal public", r"reciprocal public license"),
    ("ruby", "ruby", r"ruby (?:s )?license|under the same terms as ruby(?: itself)?"),
    ("sleepycat", "obtain complete source", r"accompanied by information on how to obtain complete source code"),
    ("ssleay", "cryptographic software", r"this product includes cryptographic software written by eric young"),
    ("sspl", "server side public", r"server side public license"),
    ("sspl-1.0", "sspl", r"sspl (?:1 0|v1)"),
    ("sspl", "third parties as a service", r"make the functionality of the program or a modified version available to third parties as a service"),
    ("tcl", "hereby grant permission", r"the authors hereby grant permission to use copy modify distribute and license this software and its documentation"),
    ("ubuntu-font", "ubuntu font", r"ubuntu font licen[cs]e"),
    ("unicode", "unicode", r"unicode (?:inc )?license agreement|unicode license(?: v3)?"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("upl", "universal permissive", r"universal permissive license"),
    ("vim", "vim", r"vim license|vim is charityware"),
    ("w3c", "w3c", r"w3c (?:software|document)(?: and document)?(?: notice and)? license"),
    ("x11", "x consortium", r"the name of the x consortium shall not be used in advertising"),
    ("zlib", "must not be misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "plainly marked", r"altered source versions must be plainly marked as such"),
)


@dataclass(frozen=True)
class Rule:
    """A signature, looked for in texts with any of its keywords. Lower ``priority`` wins where places overlap; ``fixed`` places always stay."""

    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    priority: int
    confidence: float
    fixed: bool = False


def default_rules() -> list[Rule]:
    """Every family in every version and statement form, the sentences, and the plain phrases."""

    def whole(pattern: str) -> re.Pattern:
        return re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")

    rules = [Rule(label, (phrase.encode(),), whole(phrase), 9, 0.5, True) for phrase, label in PLAIN_PHRASES]
    rules += [Rule(label, (keyword.encode(),), whole(pattern), 0, 1.0) for label, keyword, pattern in SENTENCES]
    known = "|".join(x for _, _, name, identifier, _ in FAMILIES for x in (name, identifier) if x)
    for label, keywords, name, identifier, versions in FAMILIES:
        for priority, confidence, around in STATEMENTS:
            names = f"(?:{name}|{identifier})" if identifier and priority < 2 else f"(?:{name})"
            needed = tuple(x.encode() for x in ((SPDX,) if priority == 0 else keywords))
            for version in versions:
                named = around.format(any=known, name=rf"{names}{LINK}{version}(?! \d)")
                rules.append(Rule(f"{label}-{version.replace(' clause', '-clause').replace(' ', '.')}", needed, whole(named), 2 * priority, confidence))
            rules.append(Rule(label, needed, whole(around.format(any=known, name=names)), 2 * priority + 1, confidence * 0.9))
    return rules


class Scanner:
    """Finds license statements in one text after another."""

    def __init__(self, rules: list[Rule]):
        self.by_keywords: dict[tuple[bytes, ...], list[Rule]] = {}
        for rule in rules:
            self.by_keywords.setdefault(rule.keywords, []).append(rule)

    def __call__(self, text: bytes) -> tuple[int, list[tuple[str, int, int, float, bool]]]:
        """The number of words, and what was found: label, first word, word after the last, confidence, fixed."""
        words = text.translate(FOLD).split()
        line = b" ".join(words)
        hits = []
        for keywords, rules in self.by_keywords.items():
            if any(keyword in line for keyword in keywords):
                hits += [(rule, *m.span(m.lastgroup or 0)) for rule in rules for m in rule.pattern.finditer(line)]
        kept = []
        for rule, start, end in sorted(hits, key=lambda x: (x[0].priority, x[1] - x[2], x[1], x[0].label)):
            if rule.fixed or not any(a <= start and end <= b for other, a, b in kept if not other.fixed):
                kept.append((rule, start, end))
        found = [(r.label, line.count(b" ", 0, a), line.count(b" ", 0, b) + 1, r.confidence, r.fixed) for r, a, b in kept]
        return len(words), sorted(found, key=lambda x: (x[1], x[2], x[0]))


def licenses(text: str | Column = "text", rules: list[Rule] | None = None) -> Column:
    """The license statements of a text as a struct (n_words, found).

    A text is cut into words of letters and digits (any sign outside ASCII
    counts as a letter), A-Z lower-cased. ``found`` lists what stays: of two
    statements where one lies within the other's words, the one of better
    priority, then the longer, then the earlier. Null texts count as empty.
    """
    rules = default_rules() if rules is None else rules

    @F.arrow_udf("struct<n_words:bigint,found:array<struct<label:string,first:bigint,after:bigint,confidence:double,fixed:boolean>>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        names = ("label", "first", "after", "confidence", "fixed")
        kind = pa.struct(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()), strict=True))
        for batch in texts:
            rows = [scanner(x.as_py()) for x in batch]
            found = pa.array([[dict(zip(names, y, strict=True)) for y in x[1]] for x in rows], pa.list_(kind))
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in rows], pa.int64()), found], ["n_words", "found"])

    return scan(utf8(text))
