"""Text templates for detecting common licences."""

# (SPDX identifier, name, version, date) of each GNU licence, worded as in its title.
_GNU_SOFTWARE_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)
_GNU_DOCUMENTATION_LICENSES = (
    ("GFDL-1.1", "GNU Free Documentation License", "1.1", "March 2000"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3", "3 November 2008"),
)


def _required(phrase: str) -> str:
    return "{{" + phrase + "}}"


# (SPDX identifier, template) pairs. A template is the licence's title, a standard notice or a
# distinctive passage. Double braces mark required phrases that distinguish it from similar licences.
_LICENSE_TEXTS = (
    ("Apache-2.0", "{{Apache License Version 2.0, January 2004}}"),
    ("Apache-2.0", "Licensed {{under the Apache License, Version 2.0}}"),
    (
        "Apache-2.0",
        """Licensed under the {{Apache License, Version 2.0}} (the "License");
        you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    ("MIT", "Released {{under the MIT License}}"),
    ("MIT", "Licensed {{under the MIT License}}"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "BSD-2-Clause",
        _BSD := """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met: 1. Redistributions of source
        code must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    (
        "BSD-3-Clause",
        _BSD
        + """ 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to {{endorse or promote}} products derived from this software without specific prior
        written permission.""",
    ),
    *(
        (spdx_id, template)
        for spdx_id, name, version, date in _GNU_SOFTWARE_LICENSES
        + _GNU_DOCUMENTATION_LICENSES
        for template in (
            _required(f"{name} Version {version}, {date}"),
            "licensed " + _required(f"under the {name}, version {version}"),
        )
    ),
    *(
        (
            spdx_id,
            f"""is free software: you can redistribute it and/or modify it under the terms of the
            {_required(name)} as published by the Free Software Foundation, either
            {_required(f"version {version}")} of the License, or (at your option) any later
            version.""",
        )
        for spdx_id, name, version, _ in _GNU_SOFTWARE_LICENSES
    ),
    *(
        (
            spdx_id,
            f"""Permission is granted to copy, distribute and/or modify this document under the
            terms of the {_required(f"{name}, Version {version}")} or any later version published
            by the Free Software Foundation""",
        )
        for spdx_id, name, version, _ in _GNU_DOCUMENTATION_LICENSES
    ),
    ("MPL-1.1", "{{Mozilla Public License Version 1.1}}"),
    ("MPL-2.0", "{{Mozilla Public License Version 2.0}}"),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}.
        If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ),
    (
        "Artistic-1.0",
        """The intent of this document is to state the conditions under which a Package may be
        copied, such that the Copyright Holder maintains some {{semblance of artistic control}} over
        the development of the package""",
    ),
    (
        "Unlicense",
        "This is {{free and unencumbered software}} released into the public domain.",
    ),
    ("CC0-1.0", "{{CC0 1.0}} Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons Legal Code {{CC0 1.0}} Universal"),
    *(
        (f"CC-{code}-4.0", template)
        for code, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for template in (
            "Licensed under " + _required(f"CC {code} 4.0"),
            f"licensed under a {_required(f'Creative Commons {name} 4.0')} International License",
        )
    ),
)

TEMPLATES = (
    *_LICENSE_TEXTS,
    *(
        (name, _required(f"SPDX-License-Identifier: {name}"))
        for name in dict(_LICENSE_TEXTS)
    ),
    ("LicenseRef-All-Rights-Reserved", "{{All rights reserved}}"),
)
