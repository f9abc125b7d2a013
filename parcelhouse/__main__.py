from parcelhouse.cli import main

main()
