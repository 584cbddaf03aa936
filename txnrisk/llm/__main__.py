from txnrisk import cli
from txnrisk.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.jobs(jobs))
