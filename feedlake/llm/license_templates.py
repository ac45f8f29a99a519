"""Name and notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The text of a licence notice and the ``key_phrases`` in it that must match exactly.

    A template without key phrases is a licence name, which must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the most common licence families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names of specific versions and variants, plus other licences.
SPECIFIC_NAMES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Opening text of each licence's official notice.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License. You may obtain a copy of the License at",
        ("Apache License, Version 2.0", "except in compliance"),
    ),
    Template(
        "gpl-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation; either"
        " version 2 of the License, or (at your option) any later version.",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
        ("source and binary forms", "are permitted provided"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        ("for any purpose", "fee is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
)

DEFAULT_TEMPLATES = FAMILY_NAMES + SPECIFIC_NAMES + NOTICES
