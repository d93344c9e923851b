"""Reference texts for detecting common licenses: short notices and standard boilerplate."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a `license`.

    Templates in the same `family` are so similar that only the best match is reported.
    """

    license: str
    family: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_HEADER = """you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_LICENSE_TEXTS = {
    "MIT": ["under the MIT License", "terms of the MIT License", _MIT],
    "ISC": ["under the ISC License", _ISC],
    "BSD": [_BSD],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [_UNLICENSE],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "All-Rights-Reserved": ["All rights reserved"],
}

TEMPLATES = (
    *(
        LicenseTemplate(name, name, text)
        for name, texts in _LICENSE_TEXTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(name, "SPDX tag", f"SPDX-License-Identifier: {name}")
        for name in (
            "MIT",
            "ISC",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "Apache-2.0",
            *_GNU_LICENSES,
        )
    ),
    *(
        LicenseTemplate(license_id, name, notice)
        for license_id, (name, version) in _GNU_LICENSES.items()
        for notice in (f"{name}, version {version}", f"{name} v{version}")
    ),
    *(
        LicenseTemplate(
            license_id, "GNU header", _GNU_HEADER.format(name=name, version=version)
        )
        for license_id, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", f"CC {code}", notice)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
        for notice in (f"CC {code} {version}", f"Creative Commons {terms} {version}")
    ),
)
