from tripmart.cli import main

raise SystemExit(main())
