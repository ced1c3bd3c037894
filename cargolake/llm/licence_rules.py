"""Known licence sentences and the ordered rules that recognise licences by them.

Covered are Apache-2.0, MIT, ISC, BSD-2-Clause, BSD-3-Clause, Zlib, GPL-2.0, GPL-3.0,
LGPL-2.1, LGPL-3.0, AGPL-3.0, MPL-2.0, EPL-1.0, EPL-2.0, CC-BY-4.0, CC-BY-SA-4.0,
CC-BY-NC-4.0, CC0-1.0 and Unlicense.  The full texts of the Apache, GNU, Mozilla,
Eclipse and CC0 licences are recognised by their titles, and source files by an SPDX tag
with one licence.  Other licences, tags that combine licences and freely worded notices
give no match.
"""

# Identifier and wording of each sentence, as the licence texts and usual notices have it.
# "<name>" stands for the words that name an organisation or a program.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-title": "MIT License",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-keep-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-no-endorsement": (
        "Neither the name of <name> nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    # What follows a name that ends with a full stop, such as "Example Inc."
    "bsd-no-endorsement-end": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission."
    ),
    "bsd-no-author": (
        "The name of <name> may not be used to endorse or promote products derived from this software without specific prior "
        "written permission."
    ),
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-work": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-free": "<name> is free software:",
    "gpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."
    ),
    "gpl2-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation;"
    ),
    "gpl2-version": "either version 2 of the License, or (at your option) any later version.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl-version": "2.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "lgpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "lgpl2-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
        "Free Software Foundation;"
    ),
    "lgpl2-version": "either version 2.1 of the License, or (at your option) any later version.",
    "agpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib-liable": "In no event will the authors be held liable for any damages arising from the use of this software.",
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "epl2-materials": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/"
    ),
    "epl1-materials": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"
    ),
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl2-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-title": "Mozilla Public License Version 2.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl1-title": "Eclipse Public License - v 1.0",
    "cc0-title": "CC0 1.0 Universal",
}

# Licence and the sentences that must follow each other; of several rules that match, the longest counts.
RULES = [
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-grant", "apache-comply"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-title", "mit-grant", "mit-keep-notice"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement-end"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-2.0-only", ["gpl2-work"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-terms", "gpl2-version"]),
    ("MPL-2.0", ["mpl-subject", "mpl-version"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("Unlicense", ["public-domain"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-terms"]),
    ("LGPL-2.1-or-later", ["gpl-free", "lgpl2-terms", "lgpl2-version"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-terms"]),
    ("Zlib", ["zlib-as-is", "zlib-liable", "zlib-grant"]),
    ("EPL-2.0", ["epl2-materials"]),
    ("EPL-1.0", ["epl1-materials"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("LGPL-2.1-only", ["lgpl2-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("MPL-2.0", ["mpl-title"]),
    ("EPL-2.0", ["epl2-title"]),
    ("EPL-1.0", ["epl1-title"]),
    ("CC0-1.0", ["cc0-title"]),
]

# Names that a notice such as "This project is licensed under the ..." gives a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "Simplified BSD License"],
    "Zlib": ["zlib License", "zlib"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0"],
    "Unlicense": ["Unlicense"],
}
for _short, _long, _version in [
    ("GPL", "General", "3.0"), ("GPL", "General", "2.0"), ("AGPL", "Affero General", "3.0"),
    ("LGPL", "Lesser General", "3.0"), ("LGPL", "Lesser General", "2.1"),
]:
    _numbers = {_version, _version.removesuffix(".0")}
    _names = [
        name
        for n in sorted(_numbers)
        for title in (f"GNU {_long} Public License", f"GNU {_short}", _short)
        for name in (f"{title}, version {n}", f"{title} v{n}", f"{title} {n}")
    ] + [f"{_short}v{n}" for n in sorted(_numbers)]
    NAMES[f"{_short}-{_version}-only"] = _names + [f"{name} only" for name in _names]
    NAMES[f"{_short}-{_version}-or-later"] = [f"{name} or {end}" for name in _names for end in ("later", "any later version")]

SENTENCES |= {f"{licence} notice": f"This project is licensed under the {names[0]}." for licence, names in NAMES.items()}
RULES += [(licence, [f"{licence} notice"]) for licence in NAMES]
