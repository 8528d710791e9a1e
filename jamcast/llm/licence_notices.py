"""Standard licence notice templates and hard negative examples for licence detection."""

# Short statements, SPDX identifiers and excerpts from the official notice for each licence family.
# Families are ordered from most to least restrictive.
TEMPLATES = {
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "gpl": (
        "Licensed under the GNU General Public License.",
        "Licensed under the GNU GPL.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache 2.0 License.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "mit": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "public-domain": (
        "Dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Template variations: alternatives to "Licensed under", and optional notice prefixes and suffixes.
GRANTS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Published under",
    "This work is licensed under",
    "This project is available under",
    "The code is provided under the terms of",
)
PREFIXES = (
    "",
    "",
    "Copyright (c) 2019 The Authors.",
    "Copyright 2021 Example Ltd. All rights reserved.",
    "This file is part of the project.",
)
SUFFIXES = (
    "",
    "",
    "See the LICENSE file for details.",
    "Version 3.",
    "Version 2 or any later version.",
)

# Synthetic sentences that share vocabulary with the templates but declare none of the licence families.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car.",
    "The restaurant is licensed under the local liquor laws.",
    "The prisoner was released under strict conditions.",
    "They studied physics at MIT and later taught there.",
    "The Apache web server is running version 2.4.",
    "The museum is open to the general public on Sundays.",
    "All seats are reserved, and all rights of way are marked.",
    "The commons were a creative place to work.",
    "A gnu is a large antelope.",
    "This work is licensed under the Example Community License, version 3.",
    "Released under the Example Shared Source License.",
    "Distributed under the terms of a separate agreement.",
    "SPDX-License-Identifier: LicenseRef-Custom",
    "Permission is granted to park here free of charge.",
    "The domain is public and the source code is on the web.",
    "Send a cc by mail to the office in NC.",
    "The license plate was hidden under the bumper.",
    "This work is about the history of software and copyright.",
    "Version 2.0 was released in May, and version 4.0 is planned.",
)
