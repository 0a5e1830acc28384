"""Text templates for license detection, keyed by SPDX identifier."""

from typing import NamedTuple

# Ordered from least to most restrictive for text reuse.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    license: str
    category: str
    wording: str


# Each license's category and the aliases used for it in short notices.
_LICENSE_NAMES = {
    "MIT": ("permissive", ["MIT License"]),
    "ISC": ("permissive", ["ISC License"]),
    "Apache-2.0": (
        "permissive",
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    ),
    "BSD-2-Clause": ("permissive", ["BSD 2-Clause License", "2-Clause BSD License"]),
    "BSD-3-Clause": ("permissive", ["BSD 3-Clause License", "3-Clause BSD License"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "EPL-2.0": ("copyleft", ["Eclipse Public License 2.0"]),
    "CC0-1.0": ("public-domain", ["CC0 1.0"]),
    "Unlicense": ("public-domain", ["Unlicense"]),
}
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}

# Each license's grant clause or recommended file header.
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""


def standard_templates() -> list[Template]:
    """Build the default templates: each license's SPDX tag, "under <name>" for each alias, and its text if defined."""
    license_names = dict(_LICENSE_NAMES)
    license_texts = dict(_LICENSE_TEXTS)
    for spdx_id, (name, version) in _GNU.items():
        acronym = spdx_id.partition("-")[0]
        license_names[spdx_id] = (
            "copyleft",
            [
                f"{name}, version {version}",
                f"{name} v{version}",
                f"{acronym}v{version}",
                spdx_id,
            ],
        )
        license_texts[spdx_id] = _GNU_NOTICE.format(name, version)
    for terms, (category, name) in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            license_names[f"CC-{terms}-{version}"] = (
                category,
                [f"CC {terms} {version}", f"Creative Commons {name} {version}"],
            )

    templates = [
        Template("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved")
    ]
    for spdx_id, (category, aliases) in license_names.items():
        variants = [
            f"SPDX-License-Identifier: {spdx_id}",
            *(f"under {name}" for name in aliases),
            license_texts.get(spdx_id),
        ]
        templates += [Template(spdx_id, category, text) for text in variants if text]
    return templates
