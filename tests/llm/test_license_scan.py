"""Tests for license detection based on known sentences and their order."""

from spanledger.llm.license_scan import scan_licenses
from tests.llm.made_up import collect_by_id, table

BSD_PREAMBLE = """/* Copyright (c) 2020 Somebody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
BSD_NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Somebody nor those of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

EXPECTED_LICENSES = {
    "Words.\nLicensed under the Apache License, Version 2.0. More.": (
        "Apache-2.0",
        "permissive",
    ),
    "a | b |\nRELEASED UNDER THE MIT LICENCE": ("MIT", "permissive"),
    "It is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Distributed under the GPLv2+": ("GPL-2.0-or-later", "copyleft"),
    "Released under the GPL.": ("GPL", "copyleft"),
    GPL_HEADER.format("", 3): ("GPL-3.0-or-later", "copyleft"),
    GPL_HEADER.format("Lesser ", 2.1): ("LGPL-2.1-or-later", "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC", "noncommercial"),
    "Licensed under CC BY-NC-SA 4.0.": ("CC-BY-NC-SA", "noncommercial"),
    "Available under the Creative Commons Attribution-ShareAlike License.": (
        "CC-BY-SA",
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ("Apache-2.0 MIT", "permissive"),
    "Released under the MIT License. Art is licensed under CC BY-ND.": (
        "MIT CC-BY-ND",
        "no_derivatives",
    ),
    BSD_PREAMBLE
    + BSD_NON_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: ("BSD-3-Clause", "permissive"),
    BSD_PREAMBLE + BSD_DISCLAIMER: ("BSD-2-Clause", "permissive"),
    (MIT_GRANT + MIT_NOTICE) * 2: ("MIT", "permissive"),
    MIT_NOTICE + MIT_GRANT: ("", "unknown"),
    "© 2021 Somebody. All rights reserved.": ("All-Rights-Reserved", "reserved"),
    "This work is dedicated to the public domain.": ("Public-Domain", "public_domain"),
    "This is not licensed under the MIT License.": ("", "unknown"),
    "Licensed under the Made-Up License.": ("", "unknown"),
    "They studied human rights at MIT and run Apache 2. Copyright 2020.": ("", "none"),
    "filler words. " * 100_000
    + "Released under the MIT License.": ("MIT", "permissive"),
    "licensed under " * 20_000: ("", "unknown"),
    "": ("", "none"),
    None: ("", "none"),
}


def test_detects_licenses_and_most_restrictive_terms(spark):
    actual = collect_by_id(
        scan_licenses(table(spark, list(EXPECTED_LICENSES))),
        "licenses",
        "license_terms",
    )
    assert [(" ".join(actual[n][0]), actual[n][1]) for n in sorted(actual)] == list(
        EXPECTED_LICENSES.values()
    )


def test_reports_sentences_in_document_order(spark):
    scanned = scan_licenses(table(spark, [f"{MIT_NOTICE}Nothing. {MIT_GRANT}"]))
    assert collect_by_id(scanned, "license_sentences") == {
        0: ["mit_notice", "mit_permission"]
    }
