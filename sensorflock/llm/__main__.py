from sensorflock.llm.cli import main

main()
