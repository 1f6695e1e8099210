"""``python -m pagegraph <command> <input> <output>``: the file pipelines' command line."""

from pagegraph.plans.pipelines import main

main()
