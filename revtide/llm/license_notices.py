"""Training examples and reference text for license detection."""

# Examples per license family: common one-line notices, then sentences from the standard header or license text.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.',
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "Released under the MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 2 or later.",
        "This work is released under the GNU General Public License, version 3.",
        "Released under the GNU GPL v3.",
        "Licensed under the GPLv2.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This work is released under the GNU LGPL v2.1.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This work is released under the GNU AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "https://creativecommons.org/licenses/by/4.0/",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "https://creativecommons.org/licenses/by-sa/4.0/",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        "https://creativecommons.org/licenses/by-nc/4.0/",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "https://creativecommons.org/licenses/by-nd/4.0/",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the author. All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Hard negatives: sentences that use license vocabulary but grant no rights, and notices outside the families above.
NEGATIVE_SENTENCES = (
    "She lost her driving license last winter.",
    "The restaurant is licensed to sell wine under the new law.",
    "The prisoner was released under the terms of the agreement.",
    "The album was released under a different name, and version 2 came later.",
    "He studied at MIT and now works on a software project.",
    "Researchers at MIT published the results.",
    "The book appeared with MIT Press.",
    "Wir fahren mit dem Zug und kommen mit Freunden.",
    "Mit freundlichen Grüßen",
    "The Apache helicopter was flown by a licensed pilot.",
    "Restart the Apache web server.",
    "Apache Spark reads the table.",
    "The Apache people live in the southwest.",
    "Look for the error in the Apache log.",
    "We upgraded the Apache server from version 2.2 to 2.4.",
    "Open the page in Mozilla Firefox.",
    "Life as an expat has its lesser joys.",
    "Install Apache on GNU Linux or BSD, version 2.0 or later.",
    "The library is open to the general public free of charge.",
    "Human rights are reserved for nobody in particular.",
    "All seats are reserved until the program starts.",
    "The author has received a copy of the publication.",
    "The House of Commons praised the creative work of the foundation.",
    "Register a domain for your public source code.",
    "Attribution of the painting is subject to an international dispute.",
    "Smoking is strictly prohibited without written permission.",
    "Copyright law differs from one country to the next.",
    "Please cc me on the confidential file by 4.",
    "The engine has 125 cc and was built by hand.",
    "Cc: the whole team",
    "This was written by a creative team.",
    "Version 3.0 of the documentation is available at https://www.example.org/",
    "Which license should I choose for this work?",
    "Your TV licence is due for renewal in March.",
    "Enter the license key to activate the product.",
    "By using this site you agree to the terms of service and the privacy policy.",
    "The warranty does not cover damage caused by misuse.",
    "The new release fixes a bug in version 2.1 of the library.",
    "A simplified proof is given in section 3.",
    "The second clause of the contract was removed.",
    "The bank trades shares and derivatives.",
    "The general was welcomed by the public.",
    "A herd of gnu crossed the river.",
    "The dedication of the public park drew a crowd.",
    "The load is distributed over the remaining servers.",
    "See the LICENSE file for the terms and conditions.",
    "Licensed under the Eclipse Public License, version 2.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "This work is licensed under the Open Government Licence, version 3.",
    "This project is licensed under the terms of the zlib license.",
    "Released under the Artistic License 2.0.",
    "Released under the SIL Open Font License.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the GNU Free Documentation License, version 1.3.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: Zlib",
)

# Common license names for each family. Each name must identify the license unambiguously, even without context.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT licence", "MIT license", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache-2.0",
        "the Apache licence",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "the New BSD License",
        "the Simplified BSD licence",
    ),
    "MPL": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 1.1",
        "MPL-2.0",
        "the MPL",
        "MPL",
    ),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "GPL-2.0-only",
        "GPLv3",
        "GPL",
    ),
    "LGPL": (
        "the GNU Lesser General Public License, version 3",
        "the GNU Lesser General Public License",
        "LGPL-2.1-only",
        "LGPLv3",
        "LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU Affero General Public License",
        "AGPL-3.0-only",
        "AGPLv3",
        "AGPL",
    ),
    "CC-BY": ("CC BY 4.0", "CC BY 2.0", "a Creative Commons Attribution 3.0 License"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 2.0",
        "a Creative Commons Attribution-ShareAlike 3.0 License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 2.0",
        "a Creative Commons Attribution-NonCommercial 3.0 License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 2.0",
        "a Creative Commons Attribution-NoDerivatives 3.0 License",
    ),
    "public-domain": (
        "CC0 1.0",
        "the Unlicense",
        "a Creative Commons public domain dedication",
    ),
}

# Licenses outside the supported families.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License, version 2.0",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the Artistic License 2.0",
    "the Boost Software License",
    "the Open Database License",
    "the Microsoft Public License",
    "the ISC licence",
    "CDDL-1.0",
    "a commercial license",
)

# Training pairs each template with every license name, so the model predicts the family from the name, not the phrasing.
DECLARATION_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
    "This software is released under {} or any later version.",
    "This file is subject to the terms of {}.",
    "The source code is made available under {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "You should have received a copy of {} along with this program.",
    "Except where otherwise noted, content on this site is published under {}.",
    "Copyright the contributors, provided under {}. See the LICENSE file for details.",
)

# English stop words. N-grams consisting only of these carry no license signal and are excluded from the features.
STOP_WORDS = (
    "a all an and any are as at be by can for from has have he i in into is it its me my no not now of on one or she "
    "should that the this to until was which with you your"
).split()
