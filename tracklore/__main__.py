from tracklore.cli import main

main()
