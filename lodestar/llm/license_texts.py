"""Sentences by which licences are recognised, and the rules that name a licence by its sentences."""

from __future__ import annotations

# Sentence identifiers and the sentences as licences print them.
SENTENCES = {
    "all-rights-reserved": ["All rights reserved"],
    "public-domain": ["This work is in the public domain", "Released into the public domain",
                      "This is free and unencumbered software released into the public domain"],
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License", "MIT License", "The MIT License",
                 "This project is licensed under the MIT License", "Distributed under the MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "isc-grant": [f"Permission to use, copy, modify, {joined} distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies" for joined in ("and/or", "and")],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of "
                   "conditions and the following disclaimer in the documentation and/or other materials provided "
                   "with the distribution"],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written "
                    "permission"],
    "apache-2": ["Licensed under the Apache License, Version 2.0",
                 "Licensed under the Apache License, Version 2.0 (the \"License\")",
                 "This project is licensed under the Apache License, Version 2.0"],
    "apache-compliance": ["you may not use this file except in compliance with the License"],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "boost-1": ["Distributed under the Boost Software License, Version 1.0"],
    "apache-title": ["Apache License"],
    "apache-version-2": ["Version 2.0, January 2004"],
    **{f"later-than-{version}": [f"either version {version} of the License, or (at your option) any later version"]
       for version in ("2", "2.1", "3")},
}

# Licences as they are named in machine-readable tags; each becomes a sentence and a rule of its own.
TAGS = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "BSL-1.0", "CC0-1.0", "Unlicense",
        *[f"{name}-{end}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("only", "or-later")]]
SENTENCES |= {f"tag-{tag.lower()}": [f"SPDX-License-Identifier: {tag}"] for tag in TAGS}

# The GNU licences state their name and version in the same few sentences.
for _name, _id in (("GNU General Public License", "gpl"), ("GNU Lesser General Public License", "lgpl"),
                   ("GNU Affero General Public License", "agpl")):
    for _version in ("2", "2.1", "3"):
        SENTENCES[f"{_id}-{_version}"] = [
            f"{begin} the {_name}{comma} version {_version}" for comma in (",", "")
            for begin in ("This work is licensed under", "Licensed under", "Released under")] + [
            f"{begin} under the terms of version {_version} of the {_name}{end}"
            for begin in ("you can redistribute it and/or modify it", "Licensed", "Released")
            for end in ("", " as published by the Free Software Foundation")]
    SENTENCES[f"{_id}-terms"] = [f"you can redistribute it and/or modify it under the terms of the {_name} as "
                                 "published by the Free Software Foundation"]
    # Since version 3 the notice has a comma between the two, which makes them one sentence.
    for _version in ("2", "2.1", "3"):
        SENTENCES[f"{_id}-{_version}-or-later"] = [f"{terms}, {later}" for terms in SENTENCES[f"{_id}-terms"]
                                                   for later in SENTENCES[f"later-than-{_version}"]]

# So do the Creative Commons licences, by their short or their full names.
for _kind, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        # Before version 4.0, "NoDerivatives" was "NoDerivs".
        _full = _name if _version == "4.0" else _name.replace("NoDerivatives", "NoDerivs")
        SENTENCES[f"cc-{_kind.lower()}-{_version}"] = [
            f"{begin} {name}" for begin in ("Licensed under", "This work is licensed under", "Released under")
            for name in (f"CC {_kind} {_version}", *[f"{article} Creative Commons {_full} {_version}{scope} License"
                                                     for article in ("a", "the") for scope in (f" {_scope}", "")])]

# Licences and the sentences that make them up, in order; an earlier rule takes its sentences first.
RULES = [
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2", "apache-compliance"]),
    *[(f"{name.upper()}-{version}-or-later", path) for name in ("gpl", "lgpl", "agpl") for version in ("2", "2.1", "3")
      for path in ([f"{name}-terms", f"later-than-{version}"], [f"{name}-{version}-or-later"])],
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2"]),
    ("Apache-2.0", ["apache-title", "apache-version-2"]),
    ("MPL-2.0", ["mpl-2"]),
    ("BSL-1.0", ["boost-1"]),
    ("public-domain", ["public-domain"]),
    ("all-rights-reserved", ["all-rights-reserved"]),
    *[(tag, [f"tag-{tag.lower()}"]) for tag in TAGS],
    *[(name.upper(), [name]) for name in SENTENCES
      if name.startswith(("gpl-", "lgpl-", "agpl-", "cc-")) and not name.endswith(("-terms", "-or-later"))],
]
