"""Standard notices of common licences, and what tells their versions apart."""

from quarry.llm.licenses import scan_licenses

GNU = """This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in
binary form must reproduce the above copyright notice in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
ENDORSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
TEXTS = {
    GNU.format("General", "3"): "GPL-3.0,gpl",
    GNU.format("General", "2"): "GPL-2.0,gpl",
    GNU.format("Lesser General", "2.1"): "LGPL-2.1",
    GNU.format("Lesser General", "3"): "LGPL-3.0",
    GNU.format("Affero General", "3"): "AGPL-3.0",
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "GPL-3.0,gpl",
    BSD.format(""): "BSD-2-Clause,bsd",
    BSD.format(ENDORSE): "BSD-3-Clause,bsd",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
    "You can use this software for any purpose and redistribute it with its license.": "",
}


def test_standard_notices(spark):
    docs = spark.createDataFrame([(i, f"Some words before. {text} And after.") for i, text in enumerate(TEXTS)], "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(TEXTS.values())
