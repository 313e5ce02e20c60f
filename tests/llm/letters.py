"""Hand-written evaluation texts for the tagger, with person names in brackets. All people and events are fictional."""

import re

# Development set, used to select the tagger's features and training sentences.
DEVELOPMENT = [
    "The inquest heard that [Oluwaseun Adeyemi] had reported the faulty boiler twice. Nobody from Harbourside Lettings"
    " came. By February, [Adeyemi] was sleeping at a cousin's flat in Leeds.",
    "Minutes of the allotment committee. Present: [Birgit Lindqvist], [Tobias Wren] and [Mei Fong]. [Wren] objected to"
    " the new fence. Compost will be delivered on Saturday. [Lindqvist] closed the meeting at nine.",
    "I finally got hold of [Dmitri] about the van. Apparently [Dmitri] lent it to his brother, so we are stuck until"
    " Thursday. Could you check whether [Yasmin] still has the trailer?",
    "Rainfall in the Atacama Desert is close to zero. Astronomers value the dry air, and the Paranal Observatory was"
    " built there for that reason. Visitors must book ahead.",
    "Discharge note for [Henrietta Blackwood], admitted on Monday with chest pain. Troponin was normal. Mrs [Blackwood]"
    " should see her own doctor within a week. Aspirin was stopped.",
    "Striker [Kwame Boateng] scored twice as Riverside United won at home. The second goal came from a cross by"
    " [Niall Fitzgerald]. Fans sang for [Boateng] long after the whistle.",
    "To install the package, open Terminal and run the script. Windows users need PowerShell instead. Errors are"
    " written to the log. See the Frequently Asked Questions for more.",
    "The novel follows a lighthouse keeper in Norway. Its author, [Ingrid Halvorsen], spent a winter there herself."
    " Critics have compared [Halvorsen] with [Tove Eklund], whom she never met.",
    "Dear Hiring Manager, I am applying for the post in Accounts Payable. Hiring me would bring ten years of practice."
    " My former Manager, [Rosalind Achebe], can give a reference. Sincerely, [Tariq Mansour]",
    "Police are looking for [Vincent Moretti], 58, last seen leaving Central Station. [Moretti] walks with a stick."
    " Anyone with news should ring Sergeant [Pauline Drake].",
    "Shares in Northgate Mining fell on Tuesday. Copper prices were partly to blame. Chief executive [Lucia Ferreira]"
    " told investors that the worst was over, but analysts doubt that [Ferreira] will last the year.",
    "Preheat the oven. Butter a tin and line it with paper. Flour and sugar go in first. Serve warm, with Greek yoghurt"
    " or a spoonful of Cornish cream.",
    "[Soren] and I drove to Aberdeen last weekend. We stayed with [Morag Sinclair], who taught [Soren] the fiddle years"
    " ago. Snow kept us there an extra night.",
    "The tenant, [Bartholomew Quigley], shall pay rent monthly. Notices to [Quigley] go to Flat 2, Elm Road. This"
    " Agreement is governed by the law of Ireland. Witnessed by [Anjali Deshpande].",
]

# Held-out set, written after development. Do not use it for tuning.
HELD_OUT = [
    "Our neighbour [Gwendolyn Pryce] has lost her cat again. It answers to Biscuit. If you find it, knock at number"
    " nine or leave a note with [Pryce] at the Corner Bakery.",
    "The appeal was heard in Edinburgh. Counsel for [Matthias Oberle] argued that the search had been unlawful. The"
    " judges disagreed, and [Oberle] returns to prison on Friday.",
    "Photosynthesis turns light into sugar. Chlorophyll absorbs red and blue. Plants in the Amazon Basin do this all"
    " year, unlike those of Northern Europe.",
    "Handover: [Femi] restarted the queue at midnight. Latency is back to normal. I owe [Femi] a coffee. Ask"
    " [Katarzyna Wójcik] before touching the replica.",
    "Cellist [Amara Nwosu] gave her first recital at Wigmore Hall last night. The programme was long, yet [Nwosu] never"
    " tired. Her accompanist was [Leopold Varga].",
    "Guest [Thaddeus Kowal] complained about noise from the lift. We moved [Kowal] to the Garden Suite and sent fruit."
    " Housekeeping has been told.",
    "Trains to Cardiff are cancelled. Replacement buses leave from Temple Meads every hour. Tickets remain valid on"
    " Coastal Express services.",
    "The prize went to [Sunita Raghavan] and [Emeric Duval] for their work on enzymes. [Raghavan] thanked her students."
    " Reporters could not reach [Duval], who was fishing.",
    "My grandmother, [Philomena Keane], kept bees until she was ninety. Everyone in Galway knew [Philomena]. Honey"
    " still makes me think of her.",
    "Interview notes. Candidate [Zoltan Farkas] knows Python and some Rust. References from Bluebird Software were"
    " warm. I would hire [Farkas], and so would [Noor].",
]


def marked(text: str) -> tuple[str, set[tuple[int, int]]]:
    """Return the text with brackets removed and the (start, end) offsets of the annotated spans in it."""
    matches = enumerate(re.finditer(r"\[.*?]", text))
    return re.sub(r"[][]", "", text), {
        (match.start() - 2 * i, match.end() - 2 * i - 2) for i, match in matches
    }
