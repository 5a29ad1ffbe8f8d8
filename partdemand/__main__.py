from partdemand.cli import main

main()
