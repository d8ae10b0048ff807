"""Licence notice templates used to train the licence classifier."""

from collections.abc import Iterator

UNKNOWN = "unknown"

# Licence statement templates, with a placeholder for the licence name.
STATEMENTS = (
    "licensed under {}",
    "licensed under the {}",
    "this work is licensed under a {}",
    "released under {}",
    "released under the {}",
    "available under the {}",
    "distributed under the terms of the {}",
    "license: {}",
    "SPDX-License-Identifier: {}",
)

# Common licence names, by family.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause", "BSD-style license"),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "MIT", "Expat License"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Unlicense"),
}

# Key sentences from each licence's standard boilerplate notice.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation"
)
NOTICES = {
    "agpl": (_GNU_NOTICE.format("GNU Affero General Public License"),),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ),
    "gpl": (_GNU_NOTICE.format("GNU General Public License"),),
    "lgpl": (_GNU_NOTICE.format("GNU Lesser General Public License"),),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Negative examples: licences outside the families above, and unrelated sentences that use licence vocabulary.
OTHER_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "GNU Free Documentation License",
    "Open Government Licence v3.0",
    "commercial agreement",
)
HARD_NEGATIVES = (
    "You must renew your driving license every ten years.",
    "The bar is licensed to sell wine under the terms of the local act.",
    "The prisoner was released under supervision.",
    "The Apache web server, version 2.0, is available for download.",
    "She studied software engineering at MIT.",
    "Mozilla has released a public version of the browser.",
    "The general public may use the library free of charge.",
    "All seats are reserved, and all members have equal rights.",
    "The report was published by the foundation without modification.",
    "Permission to build is granted if the following conditions are met.",
    "This file is part of the source code and the documentation.",
    "Creative work needs attribution, even in the commons.",
    "Send a copy by mail and cc the publisher.",
    "GNU and BSD tools differ in the use of this option.",
)


def templates() -> Iterator[tuple[str, str]]:
    """Yield ``(family, text)`` for every template. Negative examples are labelled :data:`UNKNOWN`."""
    for family, names in (NAMES | {UNKNOWN: OTHER_NAMES}).items():
        yield from (
            (family, statement.format(name))
            for name in names
            for statement in STATEMENTS
        )
    for family, notices in (NOTICES | {UNKNOWN: HARD_NEGATIVES}).items():
        yield from ((family, notice) for notice in notices)
