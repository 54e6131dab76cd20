from playmix.cli import main

main()
