from tonegrove.cli import main

main()
