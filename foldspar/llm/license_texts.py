"""Text templates for license detection."""

from dataclasses import dataclass

import regex

# Every non-alphanumeric ASCII character is a word separator. Only A to Z are lowercased for comparison.
# The JVM matches these named classes many times faster than the same set written as four ranges.
WORD = r"[\p{Alnum}\P{ASCII}]+"
SEPARATOR = r"[^\p{Alnum}\P{ASCII}]"


@dataclass(frozen=True)
class Template:
    """A labelled license text. ``tolerance`` is the maximum word edit distance, as a fraction of its word count."""

    label: str
    text: str
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if not self.words or not 0 <= self.tolerance < 1:
            raise ValueError(
                f"the template {self.label!r} needs a word, and a tolerance from 0 to below 1"
            )

    @property
    def words(self) -> list[str]:
        return regex.findall(WORD, self.text.encode().lower().decode())

    @property
    def max_edits(self) -> int:
        return int(self.tolerance * len(self.words))


# License names, which must match word for word. The first four represent whole license families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Standard grants and notices of public licenses, fuzzy-matched to allow minor rewording.
NOTICES = tuple(
    Template(label, text, tolerance=0.2)
    for label, text in {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
            associated documentation files (the "Software"), to deal in the Software without restriction, including
            without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
            copies of the Software, and to permit persons to whom the Software is furnished to do so""",
        "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the
            License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
            writing, software distributed under the License is distributed on an "AS IS" BASIS""",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
            General Public License as published by the Free Software Foundation""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met: Redistributions of source code must retain the above
            copyright notice, this list of conditions and the following disclaimer""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
            is hereby granted, provided that the above copyright notice and this permission notice appear in all
            copies""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
            the MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
            copy, modify, publish, use, compile, sell, or distribute this software""",
    }.items()
)

TEMPLATES = FAMILY_NAMES + OTHER_NAMES + NOTICES
