from clickframe.cli import main

main()
