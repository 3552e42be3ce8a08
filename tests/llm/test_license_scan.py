"""Licence notices and their inheritance, on made-up files."""

from railpulse.llm.license_scan import NOTICES, scan_licences


def test_own_and_inherited(spark):
    rows = [
        (1, "a/LICENSE", "x\nReleased under the MIT License.\r\ny"),
        (2, "a/b/c/one.py", "code"),
        (3, "a/b/c/two.py", "# Licensed under the Apache License, Version 2.0.\ncode"),
        (4, "a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/b/d/three.py", None),
        (6, "z/four.py", "a licence to thrill and other words that follow here"),
        (7, None, "nothing"),
        (8, "top.py", ""),
        (9, "ab/five.py", "code"),
        (10, "a/b/d/three.py", None),
        (11, "a/six.py", "word " * 50000),
    ]
    files = spark.createDataFrame([(*r, 0.5, "k") for r in rows], "doc_id long, path string, text string, score double, line string")
    got = {r.doc_id: (r.license, r.origin) for r in scan_licences(spark, files).collect()}
    assert got == {
        1: ("MIT", "own"), 2: ("GPL-3.0", "inherited"), 3: ("Apache-2.0", "own"), 4: ("GPL-3.0", "own"),
        5: ("GPL-3.0", "inherited"), 6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None),
        10: ("GPL-3.0", "inherited"), 11: ("MIT", "inherited"),
    }
    assert scan_licences(spark, files.limit(0)).count() == 0


def test_every_notice_is_its_own_licence(spark):
    rows = [(i, name, text) for i, (name, text) in enumerate((n, t) for n, ts in NOTICES.items() for t in ts)]
    files = spark.createDataFrame([(i, f"{i}.txt", text) for i, _, text in rows], "doc_id long, path string, text string")
    assert {r.doc_id: r.license for r in scan_licences(spark, files).collect()} == {i: name for i, name, _ in rows}


def test_short_forms_and_unrecognised_notices(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/one.txt", "x\nLicensed under CC BY-NC 4.0.\ny"),
        (3, "a/two.txt", "CC BY-NC-SA 3.0"),
        (4, "a/three.txt", "Licensed under the Quux Terms of Hire."),
        (5, "a/four.txt", "All rights reserved."),
        (6, "a/five.txt", "She lost her driving licence."),
        (7, "a/b/LICENSE", "Available to members only under the Quux Licence of Hire."),
        (8, "a/b/six.txt", "code"),
    ]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    assert {r.doc_id: (r.license, r.origin) for r in scan_licences(spark, files).collect()} == {
        1: ("MIT", "own"), 2: ("CC-BY-NC-4.0", "own"), 3: ("CC-BY-NC-SA-3.0", "own"), 4: (None, None),
        5: (None, None), 6: ("MIT", "inherited"), 7: (None, None), 8: (None, None),
    }


def test_licence_files_are_known_by_their_titles(spark):
    """Openings as in the licences' own files, above text that names other licences."""
    others = "\n\nUse with the GNU Affero General Public License, version 3.\nGNU Lesser General Public License\n"
    files = {
        "GPL-2.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991",
        "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\r\n                       Version 3, 29 June 2007",
        "LGPL-2.1": "\n                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999",
        "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007",
        "MPL-2.0": "Mozilla Public License Version 2.0\n==================================",
        "Apache-2.0": "\n                                 Apache License\n                           Version 2.0, January 2004\n"
        "                        http://www.apache.org/licenses/",
    }
    rows = [(i, f"{i}/LICENSE", text + others) for i, text in enumerate(files.values())]
    found = scan_licences(spark, spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r.doc_id: r.license for r in found.collect()} == dict(enumerate(files))
