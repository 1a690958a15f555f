"""Default templates for the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text variant, labeled with its SPDX identifier if one exists."""

    license: str
    text: str


# Common one-line license notices.
NOTICES = (
    LicenseTemplate("AGPL-3.0", "GNU Affero General Public License"),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "under the Apache 2.0 license"),
    LicenseTemplate("BSD-2-Clause", "BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "BSD 3-Clause License"),
    LicenseTemplate("CC-BY-4.0", "CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    LicenseTemplate("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    LicenseTemplate("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    LicenseTemplate("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    LicenseTemplate("CC0-1.0", "CC0 1.0"),
    LicenseTemplate("GPL-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("LGPL-2.1", "Lesser General Public License, version 2"),
    LicenseTemplate("LGPL-3.0", "Lesser General Public License, version 3"),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, v. 2.0"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License Version 2.0"),
    LicenseTemplate("Proprietary", "All rights reserved"),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CONDITION = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_GPL_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU General Public License as published by the Free Software Foundation, either version {} of
    the License, or (at your option) any later version."""

# Grant clauses of licenses that are usually quoted rather than referenced by name.
GRANTS = (
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CONDITION),
    LicenseTemplate("GPL-2.0", _GPL_HEADER.format(2)),
    LicenseTemplate("GPL-3.0", _GPL_HEADER.format(3)),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    LicenseTemplate(
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
)

TEMPLATES = NOTICES + GRANTS
