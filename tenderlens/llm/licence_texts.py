"""Default training data for the licence classifier, used when no labelled paragraphs are provided."""


def _build_notices(*names: str) -> tuple[str, ...]:
    prefixes = (
        "Licensed under",
        "Released under",
        "This work is licensed under",
        "Distributed under the terms of",
    )
    return tuple(f"{prefix} {name}." for name in names for prefix in prefixes)


def _build_spdx_identifiers(*names: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {name}" for name in names)


def _build_gnu_templates(name: str, short_name: str) -> tuple[str, ...]:
    return (
        *_build_notices(
            f"the {name}",
            f"the {name}, version 3",
            f"the GNU {short_name}",
            f"the {short_name}",
        ),
        *_build_spdx_identifiers(f"{short_name}-3.0"),
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
        f"You should have received a copy of the {name} along with this program.",
    )


def _build_creative_commons_templates(*variants: tuple[str, str]) -> tuple[str, ...]:
    return tuple(
        text
        for code, name in variants
        for text in (
            *_build_notices(
                f"CC {code} 4.0", f"a Creative Commons {name} 4.0 International License"
            ),
            *_build_spdx_identifiers(f"CC-{code}-4.0"),
        )
    )


# Licence family -> common notices and distinctive paragraphs from the published licence text.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL": _build_gnu_templates("GNU Affero General Public License", "AGPL"),
    "Apache": (
        *_build_notices("the Apache License, Version 2.0", "the Apache 2.0 license"),
        *_build_spdx_identifiers("Apache-2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        *_build_notices("the BSD License", "the BSD 3-Clause License"),
        *_build_spdx_identifiers("BSD-3-Clause"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "CC-BY": _build_creative_commons_templates(("BY", "Attribution")),
    "CC-BY-NC": _build_creative_commons_templates(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "CC-BY-ND": _build_creative_commons_templates(
        ("BY-ND", "Attribution-NoDerivatives")
    ),
    "CC-BY-SA": _build_creative_commons_templates(("BY-SA", "Attribution-ShareAlike")),
    "EPL": (
        *_build_notices("the Eclipse Public License 2.0"),
        *_build_spdx_identifiers("EPL-2.0"),
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License.",
    ),
    "GPL": _build_gnu_templates("GNU General Public License", "GPL"),
    "ISC": (
        *_build_notices("the ISC License"),
        *_build_spdx_identifiers("ISC"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": _build_gnu_templates("GNU Lesser General Public License", "LGPL"),
    "MIT": (
        *_build_notices("the MIT License"),
        *_build_spdx_identifiers("MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        *_build_notices("the Mozilla Public License 2.0"),
        *_build_spdx_identifiers("MPL-2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright 2020. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced in any form without the prior written permission of the "
        "publisher.",
    ),
    "public-domain": (
        *_build_notices("CC0 1.0 Universal", "CC0", "the Unlicense"),
        *_build_spdx_identifiers("CC0-1.0", "Unlicense"),
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
}

# Synthetic hard negatives: sentences that share vocabulary with licence notices but belong to no family above.
NEGATIVE_EXAMPLES = (
    *_build_notices(
        "a custom license",
        "the company's own license, version 2",
        "a separate agreement",
        "state law",
    ),
    "The general public may use the library free of charge.",
    "She studied at MIT and later joined a software foundation.",
    "Er kam mit dem Zug und fuhr mit dem Bus.",
    "The Apache server writes one line to its log file for each request.",
    "A gnu is a large antelope of the African plains.",
    "You need a license to fish here, and permission to camp.",
    "The prisoner was released under the terms of an amnesty.",
    "All seats are reserved, and all passengers have the same rights.",
    "Human rights groups published the report in a later version.",
    "The House of Commons debated support for creative work.",
    "Please cc me on the mail and keep a copy of the files.",
    "The eclipse was seen by an international team of observers.",
    "Mozilla released a new version of its browser to the public.",
    "This program reads source code and writes a binary form of it.",
    "The domain was registered without notice to any person.",
    "Food was distributed under difficult conditions.",
    "The bar is licensed to sell wine, provided that a fee is paid.",
    "Copyright law differs from one country to the next.",
    "The talk compared the GPL with BSD and other ways to share software.",
    "You should have received a letter along with this form.",
    "The clause is subject to modification by written agreement.",
)
