"""Regex rules for detecting licenses and rights statements, based on the published license wording.

Patterns match whole words in normalized text (lowercase words separated by single spaces), so `GPL-2.0` becomes
`gpl 2 0`. Each row is (label, keywords, pattern). Every match must contain at least one of the keywords.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keywords: str
    pattern: str
    confidence: float


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_SPDX = "spdx license identifier"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}"
_BY_FSF = "as published by the free software foundation"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?later(?: version)?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = (
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    (
        "apache-2.0-with-llvm-exception",
        "llvm",
        f"{_SPDX} apache 2 0 with llvm exception",
    ),
    ("artistic-2.0", "spdx", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("cddl-1.0", "spdx", f"{_SPDX} cddl 1 0"),
    ("epl-1.0", "spdx", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("eupl-1.2", "spdx", f"{_SPDX} eupl 1 2"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    (
        "gpl-2.0-with-syscall-note",
        "syscall",
        f"{_SPDX} gpl 2 0(?: only)? with linux syscall note",
    ),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("ofl-1.1", "spdx", f"{_SPDX} ofl 1 1"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
)

# Excerpts from license texts and standard license headers.
_LICENSE_TEXT_RULES = (
    ("agpl-3.0-or-later", "affero", f"{_AGPL} {_BY_FSF} either version 3 {_OR_LATER}"),
    ("agpl-3.0", "affero", f"{_AGPL} is a free copyleft {_LICENSE} for software"),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "asf",
        f"licensed to the apache software foundation asf under one or more contributor {_LICENSE}",
    ),
    ("apache-2.0", "apache", f"apache {_LICENSE} version 2 0 january 2004"),
    (
        "artistic-1.0",
        "semblance",
        "maintains some semblance of artistic control over the development of the package",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer in return",
    ),
    (
        "blueoak-1.0.0",
        "everyone",
        f"this {_LICENSE} gives everyone as much permission to work with this software",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modifications? are",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (?:\S+ ){1,24}?may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "bsl-1.0",
        "organization",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "cc0-1.0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    (
        "cddl",
        "contents",
        "the contents of this file are subject to the terms of the common development and",
    ),
    (
        "epl",
        "accompanying",
        f"the accompanying program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    (
        "fsfap",
        "royalty",
        "copying and distribution of this file with or without modification are permitted in any"
        " medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover",
    ),
    (
        "gpl-1.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF} either version 1 {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF} either version 2 {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"{_GPL} {_BY_FSF} either version 3 {_OR_LATER}",
    ),
    ("gpl-2.0", "foundation", f"{_GPL} (?:version 2 {_BY_FSF}|{_BY_FSF} version 2)"),
    ("gpl-3.0", "foundation", f"{_GPL} (?:version 3 {_BY_FSF}|{_BY_FSF} version 3)"),
    ("gpl-2.0", "1991", f"{_GPL} version 2 june 1991"),
    ("gpl-3.0", "2007", f"{_GPL} version 3 29 june 2007"),
    (
        "hpnd",
        "sell",
        "permission to use copy modify distribute and sell this software and its documentation",
    ),
    (
        "isc",
        "fee",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without"
        " fee",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "lgpl-2.0-or-later",
        "foundation",
        f"{_LGPL} {_BY_FSF} either version 2 {_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "foundation",
        f"{_LGPL} {_BY_FSF} either version 2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "foundation",
        f"{_LGPL} {_BY_FSF} either version 3 {_OR_LATER}",
    ),
    ("lgpl-2.0", "1991", f"{_LGPL} version 2 june 1991"),
    ("lgpl-2.1", "1999", f"{_LGPL} version 2 1 february 1999"),
    ("lgpl-3.0", "2007", f"{_LGPL} version 3 29 june 2007"),
    (
        "lgpl-2.1",
        "foundation",
        f"{_LGPL} (?:version 2 1 {_BY_FSF}|{_BY_FSF} version 2 1)",
    ),
    ("lgpl-3.0", "foundation", f"{_LGPL} (?:version 3 {_BY_FSF}|{_BY_FSF} version 3)"),
    ("agpl-3.0", "affero", f"{_AGPL} (?:version 3 {_BY_FSF}|{_BY_FSF} version 3)"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", f"this {_LICENSE} governs use of the accompanying software"),
    (
        "ofl",
        "font",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "psf-2.0",
        "psf",
        f"this {_LICENSE} agreement is between the python software foundation psf",
    ),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unicode",
        "unicode",
        "permission is hereby granted free of charge to any person obtaining a copy of the unicode",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# License URLs.
_URL_RULES = (
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("lgpl", "lgpl lesser", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "opensource", f"{_OSI_SITE} mit"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
)

# License names with a version or variant, and "licensed under" notices.
_NOTICE_RULES = (
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}2 1"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("agpl-3.0", "affero", f"{_AGPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl(?:v?| {_VERSION_PREFIX})3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", f"{_AGPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache", f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2(?: 0)?"),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) {_LICENSE}",
    ),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("busl-1.1", "business", f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?"),
    ("cc-by-2.0", "cc commons", f"(?:cc by|{_CC}) {_VERSION_PREFIX}2 0"),
    ("cc-by-2.5", "cc commons", f"(?:cc by|{_CC}) {_VERSION_PREFIX}2 5"),
    ("cc-by-3.0", "cc commons", f"(?:cc by|{_CC}) {_VERSION_PREFIX}3 0"),
    ("cc-by-4.0", "cc commons", f"(?:cc by|{_CC}) {_VERSION_PREFIX}4 0"),
    ("cc-by-nc-3.0", "nc commons", f"(?:cc by nc|{_CC} {_NC}) {_VERSION_PREFIX}3 0"),
    ("cc-by-nc-4.0", "nc commons", f"(?:cc by nc|{_CC} {_NC}) {_VERSION_PREFIX}4 0"),
    (
        "cc-by-nc-nd-3.0",
        "nc commons",
        f"(?:cc by nc nd|{_CC} {_NC} {_ND}) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-nd-4.0",
        "nc commons",
        f"(?:cc by nc nd|{_CC} {_NC} {_ND}) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by-nc-sa-3.0",
        "nc commons",
        f"(?:cc by nc sa|{_CC} {_NC} {_SA}) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-sa-4.0",
        "nc commons",
        f"(?:cc by nc sa|{_CC} {_NC} {_SA}) {_VERSION_PREFIX}4 0",
    ),
    ("cc-by-nd-3.0", "cc commons", f"(?:cc by nd|{_CC} {_ND}) {_VERSION_PREFIX}3 0"),
    ("cc-by-nd-4.0", "cc commons", f"(?:cc by nd|{_CC} {_ND}) {_VERSION_PREFIX}4 0"),
    ("cc-by-sa-2.0", "cc commons", f"(?:cc by sa|{_CC} {_SA}) {_VERSION_PREFIX}2 0"),
    ("cc-by-sa-2.5", "cc commons", f"(?:cc by sa|{_CC} {_SA}) {_VERSION_PREFIX}2 5"),
    ("cc-by-sa-3.0", "cc commons", f"(?:cc by sa|{_CC} {_SA}) {_VERSION_PREFIX}3 0"),
    ("cc-by-sa-4.0", "cc commons", f"(?:cc by sa|{_CC} {_SA}) {_VERSION_PREFIX}4 0"),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", f"cecill b(?: {_LICENSE})?"),
    ("cecill-c", "cecill", f"cecill c(?: {_LICENSE})?"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:(?:gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:(?:gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu )?gpl(?:v?| {_VERSION_PREFIX})2(?: 0)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu )?gpl(?:v?| {_VERSION_PREFIX})3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "later",
        f"(?:{_GPL} {_VERSION_PREFIX}|(?:gnu )?gpl(?:v?| {_VERSION_PREFIX}))2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "later",
        f"(?:{_GPL} {_VERSION_PREFIX}|(?:gnu )?gpl(?:v?| {_VERSION_PREFIX}))3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-with-classpath-exception",
        "classpath",
        f"(?:{_GPL} {_VERSION_PREFIX}|gpl ?{_VERSION_PREFIX})2(?: 0)? with (?:the )?classpath",
    ),
    ("lgpl-2.0", "lesser library", f"{_LGPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} (?:lgpl )?{_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser library", f"{_LGPL} (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"(?:gnu )?lgpl(?:v?| {_VERSION_PREFIX})2 1"),
    (
        "lgpl-3.0",
        "lgpl lgplv3 lgpl3",
        f"(?:gnu )?lgpl(?:v?| {_VERSION_PREFIX})3(?: 0)?",
    ),
    ("lgpl-2.0-or-later", "later", f"{_LGPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    (
        "lgpl-2.1-or-later",
        "later",
        f"(?:{_LGPL} {_VERSION_PREFIX}|(?:gnu )?lgpl(?:v?| {_VERSION_PREFIX}))2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "later",
        f"(?:{_LGPL} {_VERSION_PREFIX}|(?:gnu )?lgpl(?:v?| {_VERSION_PREFIX}))3(?: 0)? {_OR_LATER}",
    ),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3[a-c]?",
    ),
    ("mit", "under", f"{_LICENSED_UNDER}(?:mit|expat)(?: {_LICENSE})?"),
    (
        "mit-0",
        "attribution",
        f"(?:{_LICENSED_UNDER})?mit no attribution(?: {_LICENSE})?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "ogl-uk-3.0",
        "government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}(?: {_LICENSE})?"),
    ("polyform-small-business", "polyform", f"polyform small business(?: {_LICENSE})?"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|text|image|code|software|book) is in the public domain",
    ),
    ("sspl-1.0", "server", f"server side public {_LICENSE}(?: {_VERSION_PREFIX}1)?"),
    (
        "upl-1.0",
        "permissive",
        f"universal permissive {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
)

# Rights reservations and usage restrictions.
_RESTRICTION_RULES = (
    ("reserved", "reserved", "all rights (?:are )?reserved"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "wszelkie", "wszelkie prawa zastrze(?:ż|z)one"),
    ("no-copying", "reproduced", r"no part of this \S+ may be (?:used or )?reproduced"),
    (
        "no-copying",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-copying",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){0,10}?prohibited",
    ),
    (
        "no-copying",
        "written",
        r"(?:copied|reproduced|distributed) (?:\S+ ){0,8}?without (?:the )?prior written",
    ),
    ("no-copying", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    (
        "no-derivatives",
        "derivative",
        "no derivative works (?:are )?(?:allowed|permitted)",
    ),
    (
        "no-machine-learning",
        "train training",
        "(?:may|must) not be used (?:to train|for training) (?:ai|machine)",
    ),
    (
        "no-machine-learning",
        "mining",
        "text and data mining (?:rights )?(?:are |is )?(?:reserved|prohibited)",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "commercial use is (?:strictly )?(?:prohibited|forbidden|not permitted)",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

# Bare license names. These have low confidence because they may only be mentioned in passing.
_NAME_RULES = (
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero agpl", f"{_AGPL}|agpl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|clarified) artistic {_LICENSE}"),
    ("artistic-or-gpl", "perl", "under the same terms as perl(?: 5)? itself"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("cc-by", "cc commons", f"cc by|{_CC}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc-by-nc", "nc commons", f"cc by nc|{_CC} {_NC}"),
    ("cc-by-nc-nd", "nc commons", f"cc by nc nd|{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "nc commons", f"cc by nc sa|{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc commons", f"cc by nd|{_CC} {_ND}"),
    ("cc-by-sa", "cc commons", f"cc by sa|{_CC} {_SA}"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc0-1.0", "cc0 zero", "cc0|(?:cc|creative commons) zero"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}|cddl",
    ),
    ("cecill", "cecill", f"cecill(?: {_LICENSE})?"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("eupl", "union eupl", f"european union public {_LICENSE}|eupl"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("gfdl", "documentation gfdl", f"(?:gnu )?free documentation {_LICENSE}|gfdl"),
    ("gpl", "general gpl", f"{_GPL}|gnu gpl|gpl {_LICENSE}d?"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lgpl", "general lgpl", f"{_LGPL}|(?:gnu )?lgpl"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    (
        "mit",
        "license licence licensed licenced",
        f"(?:mit|expat|x11) (?:style )?{_LICENSE}d?",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
)

_RULES_BY_CONFIDENCE = {
    0.99: _SPDX_TAG_RULES,
    0.95: _LICENSE_TEXT_RULES,
    0.9: _URL_RULES,
    0.85: _NOTICE_RULES,
    0.8: _RESTRICTION_RULES,
    0.6: _NAME_RULES,
}
RULES = tuple(
    LicenseRule(*row, confidence)
    for confidence, rows in _RULES_BY_CONFIDENCE.items()
    for row in rows
)
