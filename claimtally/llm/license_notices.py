"""Reference notice texts for detecting common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A notice text that identifies the license ``label``. Matching ignores case and punctuation.

    A fuzzy match must contain all ``key_words``, which distinguish the notice from those of related licenses.
    """

    label: str
    text: str
    key_words: str = ""


# Short phrases whose exact match positions are reported separately.
BASE_PHRASES = (
    Notice("mit", "under the MIT license", "MIT license"),
    Notice("apache-2", "Apache License, Version 2", "Apache 2"),
    Notice("cc-by-nc", "CC BY-NC"),
)

# The base phrases, their longer forms, and the names and standard notices of other licenses.
STANDARD_NOTICES = (
    *BASE_PHRASES,
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Notice("mit", "SPDX-License-Identifier: MIT", "MIT"),
    Notice(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        "Apache",
    ),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0", "Apache 2"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    Notice("gpl-2", "GNU General Public License, version 2", "GNU 2"),
    Notice(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        "GNU 2",
    ),
    Notice("gpl-3", "GNU General Public License, version 3", "GNU 3"),
    Notice(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        "GNU 3",
    ),
    Notice("lgpl", "GNU Lesser General Public License", "Lesser"),
    Notice("agpl", "GNU Affero General Public License", "Affero"),
    Notice(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla 2",
    ),
    Notice("cc-by", "Creative Commons Attribution 4.0 International", "Attribution 4"),
    Notice("cc-by", "CC BY 4.0", "CC"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", "ShareAlike"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial", "NonCommercial"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives", "NoDerivatives"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc0", "CC0 1.0 Universal", "CC0"),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    Notice("all-rights-reserved", "All rights reserved"),
)
