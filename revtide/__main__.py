from revtide.cli import main

raise SystemExit(main())
