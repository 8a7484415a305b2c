from touchtrail.cli import main

main()
