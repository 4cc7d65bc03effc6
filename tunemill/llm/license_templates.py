"""Templates for common license notices, labelled with SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """An SPDX identifier and one wording of its license notice."""

    license: str
    wording: str


RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear in "licensed under ..." notices.
_LICENSE_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "Unlicense": "Unlicense",
}

# The name and version of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons variants, the full names of their terms, and the versions in use.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_VERSIONS = ("3.0", "4.0")

# Grant clauses of licenses that are usually quoted instead of named.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_PASSAGES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}


def _build_templates() -> Iterator[LicenseTemplate]:
    names = [*_LICENSE_NAMES.items()]
    for spdx, (name, version) in _GNU_LICENSES.items():
        names.append((spdx, f"{name}, version {version}"))
        yield LicenseTemplate(
            spdx,
            f"you can redistribute it and/or modify it under the terms of the {name}"
            f" as published by the Free Software Foundation, either version {version}",
        )
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in _CC_VERSIONS:
            names.append((f"CC-{variant}-{version}", f"CC {variant} {version}"))
            names.append(
                (f"CC-{variant}-{version}", f"Creative Commons {full_name} {version}")
            )

    yield from (
        LicenseTemplate(spdx, f"Licensed under the {name}") for spdx, name in names
    )
    yield from (
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(names)
    )
    yield from (LicenseTemplate(spdx, passage) for spdx, passage in _PASSAGES.items())


TEMPLATES = tuple(_build_templates())
