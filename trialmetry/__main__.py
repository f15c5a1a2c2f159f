from trialmetry.cli import main

main()
