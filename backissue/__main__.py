from backissue.cli import main

raise SystemExit(main())
