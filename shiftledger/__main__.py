from shiftledger.cli import main

main()
