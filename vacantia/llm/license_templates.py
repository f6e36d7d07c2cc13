"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text to match and its label.

    A span must contain at least ``min_coverage`` of the template's words, including all the
    ``required`` words that distinguish it from similar licenses. A ``min_coverage`` of 1 requires
    an exact phrase match.
    """

    label: str
    text: str
    required: str = ""
    min_coverage: float = 0.7


# Phrases that are always reported, even when nested in a longer match.
BASE_PHRASES = (
    Template("cc-by", "cc by", min_coverage=1.0),
    Template("gpl", "general public license", min_coverage=1.0),
    Template("reserved", "all rights reserved", min_coverage=1.0),
)

# The short names of public licenses.
NAMES = (
    Template("apache-2.0", "Apache License 2.0", min_coverage=1.0),
    Template("apache-2.0", "Apache License, Version 2.0", min_coverage=1.0),
    Template("bsd", "BSD License", min_coverage=1.0),
    Template("cc-by", "Creative Commons Attribution", min_coverage=1.0),
    Template("cc-by-nc", "CC BY-NC", min_coverage=1.0),
    Template(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", min_coverage=1.0
    ),
    Template("cc-by-nc-nd", "CC BY-NC-ND", min_coverage=1.0),
    Template(
        "cc-by-nc-nd",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        min_coverage=1.0,
    ),
    Template("cc-by-nc-sa", "CC BY-NC-SA", min_coverage=1.0),
    Template(
        "cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        min_coverage=1.0,
    ),
    Template("cc-by-nd", "CC BY-ND", min_coverage=1.0),
    Template(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", min_coverage=1.0
    ),
    Template("cc-by-sa", "CC BY-SA", min_coverage=1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", min_coverage=1.0),
    Template("cc0", "CC0 1.0 Universal", min_coverage=1.0),
    Template("gfdl", "GNU Free Documentation License", min_coverage=1.0),
    Template("agpl", "Affero General Public License", min_coverage=1.0),
    Template("agpl", "Affero General Public License, version 3", min_coverage=1.0),
    Template("gpl-2.0", "General Public License, version 2", min_coverage=1.0),
    Template("gpl-3.0", "General Public License, version 3", min_coverage=1.0),
    Template("lgpl", "Lesser General Public License", min_coverage=1.0),
    Template("lgpl", "Lesser General Public License, version 2.1", min_coverage=1.0),
    Template("lgpl", "Lesser General Public License, version 3", min_coverage=1.0),
    Template("mit", "MIT License", min_coverage=1.0),
    Template("mpl", "Mozilla Public License", min_coverage=1.0),
)

# The standard notices and opening grants of public licenses, which are often copied with changes.
NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        required="apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ),
    *(
        Template(
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the GNU"
            f" {variant} General Public License as published by the Free Software Foundation,"
            f" either version {version} of the License, or (at your option) any later version.",
            required=f"{variant} {version}",
        )
        for label, variant, version in (
            ("agpl", "Affero", "3"),
            ("gpl-2.0", "", "2"),
            ("gpl-3.0", "", "3"),
            ("lgpl", "Library", "2"),
            ("lgpl", "Lesser", "2.1"),
            ("lgpl", "Lesser", "3"),
        )
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = BASE_PHRASES + NAMES + NOTICES
