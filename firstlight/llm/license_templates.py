"""Text templates for common licences: official notices and their usual short forms."""

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {name} as published by the Free Software Foundation, either version {version} of the"
    " License, or (at your option) any later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
_BSD_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom"
    " the Software is furnished to do so, subject to the following conditions:"
)

# GNU licences by SPDX id: name, version and publication date.
_GNU = {
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
# Creative Commons licence conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Licence names as they appear in prose, by SPDX id.
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "the Unlicense"),
    *(
        (spdx_id, f"the GNU {name}, version {version}")
        for spdx_id, (name, version, _) in _GNU.items()
    ),
    *(
        (f"CC-{abbreviation}-4.0", f"CC {abbreviation} 4.0")
        for abbreviation in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{abbreviation}-4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
    ),
]

# Standard licence headers, and the titles or opening paragraphs of licence files.
_NOTICES = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", _BSD_TERMS),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_ENDORSEMENT),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (spdx_id, notice)
        for spdx_id, (name, version, publication_date) in _GNU.items()
        for notice in (
            _GNU_NOTICE.format(name=name, version=version),
            f"GNU {name} Version {version}, {publication_date}",
        )
    ),
]

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

TEMPLATES = (
    *(
        (spdx_id, f"{verb} under {name}.")
        for spdx_id, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released")
    ),
    *(
        (spdx_id, f"This work is licensed under {name}.")
        for spdx_id, name in _LICENSE_NAMES
    ),
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_LICENSE_NAMES)
    ),
    *_NOTICES,
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
)
