from sensorflock.cli import main

main()
