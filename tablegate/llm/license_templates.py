"""Templates for common public license notices, as (label, template) pairs in the markup defined by ``licenses``."""

# A mention identifies a license family, but does not imply that the text is under that license.
MENTION_TEMPLATES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License
    as published by the Free Software Foundation[, Inc.], [either] version {version} [of the License]
    [, or (at your option) any later version]
"""
_GNU_LINE = "licensed under [the terms of] the GNU {name} Public License [(<abbreviation:2>)], version {version}"
_GNU_LICENSES = (
    ("gpl-2.0", "General", "2[.0]"),
    ("gpl-3.0", "General", "3[.0]"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3.0", "Lesser General", "3[.0]"),
    ("agpl-3.0", "Affero General", "3[.0]"),
)

_CREATIVE_COMMONS_LINES = (
    "licensed under [a] [the] CC {code} {version} [International] [Unported] [License]",
    "licensed under [a] [the] Creative Commons {name} {version} [International] [Unported] [License]",
)
_CREATIVE_COMMONS_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    [<bullet:1>] Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    [<bullet:1>] Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution.
    {third_clause}
    THIS SOFTWARE IS PROVIDED [BY <holder:12>] "AS IS"
"""
_BSD_THIRD_CLAUSE = """
    [<bullet:1>] Neither the name of <holder:12> nor the names of <whose:2> contributors may be used to endorse or
    promote products derived from this software without specific prior written permission.
"""

NOTICE_TEMPLATES = (
    (
        "apache-2.0",
        """
        Licensed under the Apache License, Version 2.0 [(the "License");]
        [you may not use this <thing:3> except in compliance with the License.]
        [You may obtain a copy of the License at]
        """,
    ),
    (
        "mit-notice",
        "[released] [licensed] [distributed] under [the terms of] the MIT License",
    ),
    (
        "mit-text",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of <work:10> to deal in the
        <work:2> without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the <work:2>, and to permit persons to whom the <work:3>
        furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included in
        all copies or substantial portions of the <work:1>
        """,
    ),
    ("bsd-2-clause", _BSD.format(third_clause="")),
    ("bsd-3-clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    (
        "isc",
        """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        """,
    ),
    (
        "mpl-2.0",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, <version:1> 2.0.
        [If a copy of the MPL was not distributed with this file, You can obtain one at]
        """,
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "[Copyright <holder:12>] All rights reserved."),
    *(
        (label, template.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for template in (_GNU_GRANT, _GNU_LINE)
    ),
    *(
        (f"cc-{code}-{version}", template.format(code=code, name=name, version=version))
        for code, name in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for template in _CREATIVE_COMMONS_LINES
    ),
)
