from starledger.cli import main

raise SystemExit(main())
