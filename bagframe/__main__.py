from bagframe.cli import main

main()
