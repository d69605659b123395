"""Labelled phrases and text templates for detecting public licenses."""

# License names that require an exact match.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# Maps SPDX short identifiers to license labels.
_SPDX_IDS = {
    "AGPL-3.0": "agpl-3",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "BSL-1.0": "boost",
    "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc",
    "CC-BY-ND-4.0": "cc-by-nd",
    "CC-BY-SA-4.0": "cc-by-sa",
    "CC0-1.0": "cc0",
    "EPL-2.0": "epl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "ISC": "isc",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "MIT": "mit",
    "MPL-2.0": "mpl-2",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

# GNU license names and versions, used to fill in the shared title and notice templates.
_GNU_LICENSES = {
    "agpl-3": ("Affero General", "3"),
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
}
_GNU_TITLE_TEMPLATE = "GNU {} Public License, version {}"
_GNU_NOTICE_TEMPLATE = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""

# Titles and one-line statements. These are too short for fuzzy matching.
_TITLES = (
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    ("boost", "Boost Software License, Version 1.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl-2", "Eclipse Public License 2.0"),
    ("mpl-2", "Mozilla Public License, version 2.0"),
)

# Permission grant clauses from the standard license notices.
_NOTICES = {
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib": """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions""",
}

TEMPLATES = (
    *(
        (label, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, label in _SPDX_IDS.items()
    ),
    *(
        (label, _GNU_TITLE_TEMPLATE.format(*fields))
        for label, fields in _GNU_LICENSES.items()
    ),
    *(
        (label, _GNU_NOTICE_TEMPLATE.format(*fields))
        for label, fields in _GNU_LICENSES.items()
    ),
    *_TITLES,
    *_NOTICES.items(),
)
