"""Standard notices, opening passages and full texts of common public licences, keyed by SPDX identifier."""

from importlib.resources import files


def _gnu_notices(name: str, short_name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the {name}, version {version}.",
        f"Licensed under the GNU {short_name} v{version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version.",
        f"{name} Version {version}. Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and "
        "distribute verbatim copies of this license document, but changing it is not allowed.",
    )


def _creative_commons_notices(name: str, code: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

_LICENSE_NOTICES = {
    "AGPL-3.0": _gnu_notices("GNU Affero General Public License", "AGPL", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_CONDITIONS),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    ),
    "CC-BY-4.0": _creative_commons_notices("Attribution", "BY"),
    "CC-BY-NC-4.0": _creative_commons_notices("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": _creative_commons_notices("Attribution-ShareAlike", "BY-SA"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal.",),
    "GPL-2.0": _gnu_notices("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_notices("GNU General Public License", "GPL", "3"),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": _gnu_notices("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_notices("GNU Lesser General Public License", "LGPL", "3"),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

_AFFERO_CLAUSE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of "
    "this License, if you modify the Program, your modified version must prominently offer all users interacting with "
    "it remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software."
)


def _load_full_texts() -> dict[str, tuple[str]]:
    """Load the bundled licence texts, collapsing each to a single line."""
    paths = (files("placeknit.llm") / "license_texts").iterdir()
    texts = {
        path.name.removesuffix(".txt"): " ".join(path.read_text("utf-8").split())
        for path in paths
    }
    # The AGPL is the GPL terms plus one clause. Without its own template it would be misclassified as the GPL.
    gpl_terms = (
        texts["GPL-3.0"]
        .partition("TERMS AND CONDITIONS")[2]
        .partition("END OF TERMS")[0]
    )
    texts["AGPL-3.0"] = (
        gpl_terms.replace("GNU General", "GNU Affero General") + _AFFERO_CLAUSE
    )
    return {name: (text,) for name, text in texts.items()}


_FULL_TEXTS = _load_full_texts()

# Not a licence itself, and often appears above one, so any licence in the same file takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = {
    **{
        name: (
            *_LICENSE_NOTICES.get(name, ()),
            f"SPDX-License-Identifier: {name}",
            *_FULL_TEXTS.get(name, ()),
        )
        for name in sorted({*_LICENSE_NOTICES, *_FULL_TEXTS})
    },
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}

# Keywords that flag a line or paragraph as a candidate notice. Every template contains at least one.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "public domain",
    "hereby granted",
    "redistribut",
)
