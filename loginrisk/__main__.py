from loginrisk.cli import main

main()
