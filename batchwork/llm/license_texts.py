"""Texts of common licences and of the notices that point to them, and equivalent spellings."""

from __future__ import annotations

import re

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_3 = BSD_2.replace("""

THIS SOFTWARE""", """

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE""")

BSD_3_REGENTS = BSD_3.replace("the copyright holder nor", "the University nor").replace(
    "COPYRIGHT HOLDERS AND", "REGENTS AND").replace("COPYRIGHT HOLDER OR", "REGENTS OR")

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""


def _copies(text: str, *titles: str) -> list[str]:
    """``text`` with and without a title, a reservation of rights, and numbers before its conditions."""
    bodies = dict.fromkeys([text, re.sub(r"(?m)^\d\. ", "", text)])
    return [f"{title}\n\n{rights}\n\n{body}" for body in bodies for title in ("", *titles)
            for rights in ("", "All rights reserved.")]


# Licence by SPDX identifier: its text and its usual notices.
LICENSES = {
    "MIT": [*_copies(MIT, "MIT License", "The MIT License", "The MIT License (MIT)"),
            "Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": [*_copies(ISC, "ISC License", "The ISC License"), "Licensed under the ISC License."],
    "BSD-2-Clause": [*_copies(BSD_2, "BSD 2-Clause License", "The 2-Clause BSD License"),
                     "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [*_copies(BSD_3, "BSD 3-Clause License", "The 3-Clause BSD License"), *_copies(BSD_3_REGENTS),
                     "Licensed under the BSD 3-Clause License."],
    "Apache-2.0": [APACHE_HEADER,
                   # The header's first line, as it is usually broken.
                   'Licensed under the Apache License, Version 2.0 (the "License");',
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may',
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not',
                   "Licensed under the Apache License, Version 2.0.",
                   "Released under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# Longer licences by SPDX identifier: SHA-256 digests of their canonical texts, with and without the appendix on how
# to apply them, with http or https addresses, and with the publisher's present or former street address.
DIGESTS = {
    "Apache-2.0": [
        "c8576ae30a0b39e9ce2d6e4bd15cfad76430fbf141a7db3a73e6e782c02e29f5",
        "277e489fff43c924ad6258a421eca5f9f6349f76309c52e009c42e6a61c997e0",
        "8e5cccb9b00a685882d999a6148207ee5cd97d69622a5fe7459597bddbacb88b",
        "2a6c8c4c4e91935d7df73e26c805574c94cef9cfd280ea0fa8f769eb828bb66b",
        "5c65388f0d04e0639eaececc922545c7abe191910e19100b6d2bb30d8bb58b3a",
        "c27e6cef197b564aff920aaf1ea591414abc248cddfa0ba073bf73f551121d5b",
    ],
    "Artistic-1.0-Perl": [
        "75d8bb51111812905babb1524051a9f53e8ad8d1a10cbc8903e4916ea402869b",
    ],
    "CC0-1.0": [
        "0a1be2017ec8d38dbb0dfb4f86e1c257728a1669c7fe4d3aa53a1c459e1018ee",
    ],
    "GFDL-1.2": [
        "514065b38095bd66cee60d169dd2f78695a86bc6e40b63812dc4c6fcc5336118",
        "1b3d59c9862f59d21686f8ab2d51057ad0bf5a5e64a99840b7bbbcbc1f28a36b",
        "6f70c52d2553e499f54266de9b8026dfac7f873a39cdf3fea3981bd4d76aecb8",
        "63d125e36010c474f9adec8c26d8d0d8782d72516ffa81a5c809aca855b16a44",
    ],
    "GFDL-1.3": [
        "82c42afab583a4d18bdeb73893393691f7c4ba55c7c0c6b128f04c09028f71d9",
        "85e318e6ca883e3fa28e36370dacb3f7e10b86fb6ebc1d3e4333724ce21c5cf1",
        "c9bfbc667bdb057f0c00fbd92edce42732349fa78606cd23471943b617b849fb",
        "61babd00a34aba68a117a68ac5fde332d303168eacac3163e9e77f81e6a265ff",
    ],
    "GPL-1.0": [
        "692fc0e96cb858f43533e870bb37b222d2a687b28b24c23908582b243ef22665",
        "5fe6feaa141506043382865e76d80b5b5747ad5fbf32e08019ad44b0df56c66c",
        "74d52e3a923286548434252553889b034bb48cdd7faf61097e76671fcf8f2c8f",
    ],
    "GPL-2.0": [
        "44818d02e89334fd5b9394b2695990a0af524cc7012db12966f13a78f5628287",
        "2bb42ee9add8e3aa62a28aaea1a89357664baf3db107653e6a0be4fb4128627a",
        "d517a66442f4a09ada408f2685d8f3c30b5a744ac243ef526b25c503247d254c",
        "b3faf8b797c03e59962ba1addea5e180e34800f5f3987604438eca0079fad061",
    ],
    "GPL-3.0": [
        "dc18898a84e4da4c34102a1d8999b43113fcccff6c717aae5cde20bca981f0b7",
        "75d2df823e51d921f709a5dbfef702dcec5bc32aa445d8173e2aa03991b969d5",
        "c7c4b76179390b71d6bff6b733cb7894ed6499d9a3a9a174f0ae8c82d1ec8363",
        "0146dac78c87756d210fd3b26508bf1a3c85bb775a7a1fd6d471f4201103d236",
    ],
    "LGPL-2.0": [
        "82fbf2ce6e9eee1fc1770c15a33d8c5b536a72ca54e17cce6ffad62b178448b7",
        "893292e5b1be94ce6f7a511528caf68b7434ca3753ea1bda518e73da07033294",
        "3481eadfb4767c0abaf9105890907a7778d620ac5b31eef5029dc0b4f5083ee2",
        "2922f5fc660fc820d2f6113ca225f0e221ef09361af1b1426039a2cdb41339d3",
    ],
    "LGPL-2.1": [
        "c0de486ab33c281643225c075cae414aefe780480a710a82b2fdc20c3c23ec49",
        "ec298901b68a495dbe18ef7c8afea3c4311ef2633f5de02359ee0097f3b9afe2",
        "846f7d1a86e0cc44595720655d5ca887a4e34d0f60d37cc47ffc1ce29dc64b95",
        "5a6d7d93f055022a3cce13b1ff3ed5f37cad90563aad8bdb704bdabad83f6473",
    ],
    "LGPL-3.0": [
        "572947626844a56d29ace510237040204d4085696621f319533ca366aa897913",
    ],
    "MPL-1.1": [
        "8ffcb731c5aec0a595bb166ac06247a0ab4d06ffb97f2024bc2624dd4cdf486b",
        "8feec8addb6ec34a77795e3326bf6d2d574291dce48c1e670b3120e7fd9aba9f",
    ],
    "MPL-2.0": [
        "085a00a7d5f35fd39ee7b08052486f5758ccc298a989a6393e2ce3ead8160650",
        "46738f25034c2eb15203b7488e7a33141480a41a2cc5c0c1c6da836cc587fb21",
    ],
}

# The spelling that canonical texts use, and the one it replaces.
SPELLINGS = {
    "license": "licence",
    "licensed": "licenced",
    "sublicense": "sub license",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "merchantability": "merchantibility",
    "copyright holder": "copyright owner",
    "authorized": "authorised",
    "version": "ver",
}
