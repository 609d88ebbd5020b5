from cohortspark.cli import main

main()
