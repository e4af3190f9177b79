from trialframe.cli import main

main()
