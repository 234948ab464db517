"""Standard headers and texts of common licenses, by SPDX-like name.

Short licenses stand here in full.  Those of many pages are known by their
opening words, which name the license and its version.  Phrases in braces tell
a text from its siblings.
"""

from __future__ import annotations

BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
BSD_ADVERTISING = (
    "All {advertising materials} mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization. ")
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote "
    "products} derived from this software without specific prior written permission. ")
BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

ISC_START = (
    "Permission to use, copy, modify, and/or distribute this software for any {purpose with or without fee} is hereby "
    "granted")
ISC_CONDITION = ", provided that the above copyright notice and this permission notice {appear in all copies}"
ISC_END = (
    ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")

LICENSE_TEXTS: dict[str, str | tuple[str, ...]] = {
    "BSD-2-Clause-text": BSD_START.replace("source and binary forms", "{source and binary forms}") + BSD_END,
    "BSD-3-Clause-text": BSD_START + BSD_NAMES + BSD_END,
    "BSD-4-Clause-text": BSD_START + BSD_ADVERTISING + BSD_NAMES + BSD_END,
    "ISC-text": ISC_START + ISC_CONDITION + ISC_END,
    "0BSD-text": ISC_START + ISC_END,
    "Unlicense-text": (
        "This is free and unencumbered software {released into the public domain}. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author "
        "or authors of this software dedicate any and all copyright interest in the software to the public domain. We make "
        "this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend "
        "this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this "
        "software under copyright law."),
    "Apache-2.0-header": (
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License."),
    "Apache-2.0-text": (
        "{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION 1. Definitions. \"License\" shall mean the terms and conditions for use, reproduction, "
        "and distribution as defined by Sections 1 through 9 of this document."),
    "MPL-2.0-header": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "MPL-1.1-header": (
        "The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ "
        "Software distributed under the License is distributed on an \"AS IS\" basis, WITHOUT WARRANTY OF ANY KIND, either "
        "express or implied. See the License for the specific language governing rights and limitations under the License."),
    "MPL-2.0-text": (
        "{Mozilla Public License Version 2.0} 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that "
        "creates, contributes to the creation of, or owns Covered Software."),
    "MPL-1.1-text": (
        "{MOZILLA PUBLIC LICENSE Version 1.1} 1. Definitions. 1.0.1. \"Commercial Use\" means distribution or otherwise making "
        "the Covered Code available to a third party."),
    "CC0-1.0-text": (
        "{CC0 1.0 Universal} CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. DISTRIBUTION "
        "OF THIS DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP."),
}

# Of each GNU license: its name, what a program's header calls the program, and the version with the date of its text.
for short, name, thing, version, date in (
        ("GPL", "General Public License", "program", "1.0", "February 1989"),
        ("GPL", "General Public License", "program", "2.0", "June 1991"),
        ("GPL", "General Public License", "program", "3.0", "29 June 2007"),
        ("LGPL", "Lesser General Public License", "library", "2.1", "February 1999"),
        ("LGPL", "Lesser General Public License", "library", "3.0", "29 June 2007"),
        ("AGPL", "Affero General Public License", "program", "3.0", "19 November 2007")):
    LICENSE_TEXTS[f"{short}-{version}-header"] = (
        f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the {{GNU {name} as "
        f"published}} by the Free {{Software Foundation; either version {version}}} of the License, or (at your option) any "
        f"later version. This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
        f"even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more "
        "details.")
    LICENSE_TEXTS[f"{short}-{version}-text"] = (
        f"{{GNU {name} Version {version}, {date}}} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy "
        "and distribute verbatim copies of this license document, but changing it is not allowed.")

for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    LICENSE_TEXTS[f"CC-{short}-4.0-text"] = (
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
        f"{{Creative Commons {name} 4.0}} International Public License (\"Public License\"). To the extent this Public License "
        "may be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these "
        "terms and conditions")
    for version in ("1.0", "2.0", "2.5", "3.0"):
        title = name.replace("NoDerivatives", "NoDerivs")
        LICENSE_TEXTS[f"CC-{short}-{version}-text"] = (
            f"{{{title} {version}}} CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. "
            "DISTRIBUTION OF THIS LICENSE DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP.")
